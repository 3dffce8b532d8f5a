"""Byte-pair encoding of whole texts, cut where no token can reach across.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can
never be merged, so a text may be cut there, its fragments encoded one by one
and the ids put together again. Cuts are made only after an ASCII letter or digit, or between another
printable ASCII character and the white space after it: from there on the
tokenizer's own splitting into words goes the same way whatever stands before,
so it treats the fragments as it treats the text.
Fragments recur far more often than texts; each is encoded once and remembered.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models

from tidemark.llm.batches import add_columns
from tidemark.llm.words import text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How a byte-level vocabulary splits texts into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Fragments that a worker remembers before it starts anew.
REMEMBERED = 400_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id; empty for ids without a token."""
    letters = _byte_letters()
    out = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        plain = all(c in letters for c in token)
        out[i] = bytes(letters[c] for c in token) if plain else token.encode()
    return out


def forced_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes (first * 256 + second), whether a text is to be cut between them."""
    cut = np.zeros((256, 256), dtype=bool)
    cut[0x21:0x7F, [0x20, *range(0x09, 0x0E)]] = True
    for ends_word in (slice(0x30, 0x3A), slice(0x41, 0x5B), slice(0x61, 0x7B)):
        cut[ends_word, :0x80] = cut[ends_word, 0xC0:] = True
    for token in tokens:
        for pair in zip(token, token[1:]):
            cut[pair] = False
    return cut.ravel()


def _check_merges(definition: dict) -> None:
    """Refuse tokenizers whose ids do not follow from the bytes and the order of the tokens alone.

    If merges come in the order of the ids they make and every token encodes to
    itself, then the only two neighbours that ever make up a token are those
    that its merge names, so merging by the lowest id gives the same result.
    """
    words, model = definition.get("pre_tokenizer") or {}, definition["model"]
    if words.get("type") != "ByteLevel" or words.get("add_prefix_space") or not words.get("use_regex", True):
        raise ValueError("the tokenizer must split words at byte level without a prefix space")
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in merges]
    plain = Tokenizer(models.BPE(model["vocab"], merges))
    tokens = list(model["vocab"])
    alone = plain.encode_batch_fast(tokens, add_special_tokens=False)
    if definition.get("normalizer") or made != sorted(made) or any(
            e.ids != [model["vocab"][t]] for t, e in zip(tokens, alone)):
        raise ValueError("the tokenizer's merges do not follow the order of its ids")


class _Fragments(dict):
    """The ids of fragments as 32-bit integers, encoded when first asked for."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, fragment: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.encoding.encode(fragment.decode(), allowed_special="all")
        out = self[fragment] = array("i", ids).tobytes()
        return out


class _Encoder:
    """Encodes batches of texts in a worker. It travels without the vocabulary's tables, which each task makes."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        _check_merges(parsed)
        tokens = token_bytes(Tokenizer.from_str(definition))
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.ranks = {t: i for i, t in enumerate(tokens) if t and i not in self.special.values()}
        self.cut = forced_cuts(tokens)
        self.known: _Fragments | None = None

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        if self.known is None:
            self.known = _Fragments(tiktoken.Encoding(
                "fragments", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens=self.special))
        data, offsets = text_bytes(texts)
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[1:-1] = self.cut[data[:-1].astype(np.uint16) * 256 + data[1:]]
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        whole, places = data.tobytes(), cuts.tolist()
        ids = list(map(self.known.__getitem__, [whole[a:b] for a, b in zip(places, places[1:])]))
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))]) // 4
        ends = ends[np.searchsorted(cuts, offsets)]
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))]


class _Decoder:
    def __init__(self, definition: str):
        tokens = token_bytes(Tokenizer.from_str(definition))
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __call__(self, lists: pa.Array) -> list[pa.Array]:
        lists = pc.fill_null(lists, pa.scalar([], lists.type))
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
        real = (ids >= 0) & (ids < len(self.sizes))
        ids = np.where(real, ids, 0).astype(np.int64)
        sizes = np.where(real, self.sizes[ids], 0)
        stops = np.concatenate([[0], np.cumsum(sizes)])
        data = self.letters[np.arange(stops[-1]) + np.repeat(self.starts[ids] - stops[:-1], sizes)].tobytes()
        places = stops[np.concatenate([[0], ends])].tolist()
        return [pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(places, places[1:])], pa.string())]


def encode(df: DataFrame, tokenizer: str, text: str = "text", into: str = "ids", drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the token ids of each whole text, as the tokenizer file gives them without special tokens.

    A null or empty text has an empty list.
    """
    with open(tokenizer, encoding="utf-8") as f:
        encoder = _Encoder(f.read())
    return add_columns(df, text, encoder, [T.StructField(into, T.ArrayType(T.IntegerType()))], drop)


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", into: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the text of each list of ids. Ids without a token are skipped; a null list gives an empty text."""
    with open(tokenizer, encoding="utf-8") as f:
        decoder = _Decoder(f.read())
    return add_columns(df, ids, decoder, [T.StructField(into, T.StringType())], drop)


def token_digests(df: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode the ``text`` of each ``doc_id``: the number of tokens and digests of ids and decoded text."""
    both = decode(encode(df.select("doc_id", "text"), tokenizer, drop=("text",)), tokenizer, into="decoded")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, from a round trip through the tokenizer."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())

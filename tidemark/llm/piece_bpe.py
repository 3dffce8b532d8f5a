"""Byte-level BPE by a sentencepiece model that is written straight from the ranks of a vocabulary.

Each byte is given a letter of its own, so that tokens, which are strings of
bytes, become pieces of text. A piece's score is its negative rank: the model
joins the two neighbours of the best score first, which is how byte pairs of
the lowest rank are merged. The model changes nothing in a text beforehand. A
text is split into words by the vocabulary's pattern and each word is encoded
separately; decoding puts bytes back in the place of the letters.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import add_columns

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits texts into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The letter of byte 0; the others follow it.
FIRST_LETTER = 0x100
LETTERS = {b: FIRST_LETTER + b for b in range(256)}
#: Characters of a text whose words are found all at once, and how many words of a longer one.
LONG, AT_ONCE = 1 << 20, 200_000
#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 400_000
#: A character that is neither letter, digit nor white space in any version of Unicode.
OTHER = "\ue000"


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank: lines of a token in base64 and its rank, which run from 0 without gaps."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, f))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _number(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(tag: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer: a number, a 32-bit float, or bytes with their length."""
    if isinstance(value, bytes):
        return _number(tag << 3 | 2) + _number(len(value)) + value
    if isinstance(value, float):
        return _number(tag << 3 | 5) + np.float32(value).tobytes()
    return _number(tag << 3) + _number(value)


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which a token's id is its rank; one more id stands for the unknown."""
    if len(tokens) >= 1 << 24:
        raise ValueError("scores of 32 bits tell at most 16,777,215 ranks apart")
    normal, unknown, bpe = 1, 2, 2
    pieces = [(as_letters(t), -float(rank), normal) for rank, t in enumerate(tokens)] + [("<unk>", 0.0, unknown)]
    body = b"".join(_field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind)) for text, score, kind in pieces)
    unchanged = _field(1, b"identity") + b"".join(_field(option, 0) for option in (3, 4, 5))
    return body + _field(2, _field(3, bpe)) + _field(3, unchanged)


def as_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(LETTERS)


def _read_differently() -> str:
    """A character class of what one Unicode version calls a letter or digit and the other doesn't.

    Vocabularies of this kind are defined by the characters that tiktoken
    knows; the splitting here may know more recent ones.
    """
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    bytes_only = {bytes([b]): b for b in range(256)}
    odd: set[str] = set()
    for kind in (r"\p{L}", r"\p{N}"):
        theirs = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks=bytes_only, special_tokens={})
        odd |= set(theirs.decode(theirs.encode_ordinary(every))) ^ set(regex.findall(kind, every))
    points = np.array(sorted(map(ord, odd)))
    runs = np.split(points, np.flatnonzero(np.diff(points) != 1) + 1) if len(points) else []
    return "".join(f"{chr(r[0])}-{chr(r[-1])}" for r in runs)


class PieceEncoder:
    """Ids of whole texts. It travels as the model's bytes; each worker loads the model once a task."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        if missing := {bytes([b]) for b in range(256)} - set(tokens):
            raise ValueError(f"{len(missing)} bytes have no token")
        self.model, self.pattern, self.odd = piece_model(tokens), pattern, _read_differently()
        self.pieces: sentencepiece.SentencePieceProcessor | None = None

    def _load(self) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.words, self.known = regex.compile(self.pattern), {}
        self.replaced = regex.compile(f"[{self.odd}]") if self.odd else None

    def _split(self, text: str) -> Iterator[Sequence[str]]:
        """The words of a text; those of long texts a part at a time."""
        plain = text if text.isascii() or not self.replaced else self.replaced.sub(OTHER, text)
        if plain != text:
            yield from batched((text[m.start():m.end()] for m in self.words.finditer(plain)), AT_ONCE)
        elif len(text) > LONG:
            yield from batched((m[0] for m in self.words.finditer(text)), AT_ONCE)
        else:
            yield self.words.findall(text)

    def _ids(self, words: Sequence[str]) -> bytes:
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set(words).difference(self.known))
        encoded = self.pieces.encode([as_letters(w.encode()) for w in new], num_threads=1) if new else []
        self.known.update((w, array("i", ids).tobytes()) for w, ids in zip(new, encoded))
        return b"".join(map(self.known.__getitem__, words))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        if self.pieces is None:
            self._load()
        out = [b"".join(map(self._ids, self._split(t or ""))) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, out)]) // 4
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(out), "<i4")))]


class PieceDecoder:
    """Bytes of lists of ids: the letters of the pieces, each put back to its byte."""

    def __init__(self, tokens: list[bytes]):
        self.model = piece_model(tokens)
        self.bytes: list[bytes] | None = None

    def __call__(self, lists: pa.Array) -> list[pa.Array]:
        if self.bytes is None:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            bytes_of = {letter: byte for byte, letter in LETTERS.items()}
            self.bytes = [model.id_to_piece(i).translate(bytes_of).encode("latin-1") for i in range(len(model) - 1)]
        last = len(self.bytes)
        ids = pc.fill_null(pc.if_else(pc.less(lists.flatten(), last), lists.flatten(), -1), -1).to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.concatenate([[0], pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)]))
        rows = (ids[a:b] for a, b in zip(ends[:-1].astype(int), ends[1:].astype(int)))
        return [pa.array([b"".join(map(self.bytes.__getitem__, r[r >= 0].tolist())) for r in rows], pa.binary())]


def encode_pieces(df: DataFrame, ranks: str, text: str = "text", into: str = "ids", pattern: str = PATTERN,
                  drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the token ids of each whole text under the rank file ``ranks``.

    Strings of special tokens are ordinary text. A null or empty text has an
    empty list. Repeated rows are encoded alike and stay repeated.
    """
    return add_columns(df, text, PieceEncoder(read_ranks(ranks), pattern),
                       [T.StructField(into, T.ArrayType(T.IntegerType()))], drop)


def decode_pieces(df: DataFrame, ranks: str, ids: str = "ids", into: str = "decoded", drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the bytes of each list of ids, which need not be whole characters.

    Null ids and ids without a token are skipped; a null list gives no bytes.
    """
    return add_columns(df, ids, PieceDecoder(read_ranks(ranks)), [T.StructField(into, T.BinaryType())], drop)


def _packed(lists: pa.Array) -> list[pa.Array]:
    ids, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes(), lists.offsets.to_numpy()
    places = (4 * (ends - ends[0]).astype(np.int64)).tolist()
    return [pa.array([ids[a:b] for a, b in zip(places, places[1:])], pa.binary())]


def piece_digests(df: DataFrame, ranks: str) -> DataFrame:
    """Encode the ``text`` of each ``doc_id``, decode the ids, and return their number and digests of ids and text."""
    tokens = read_ranks(ranks)
    encoder, decoder = PieceEncoder(tokens), PieceDecoder(tokens)

    def both(texts: pa.Array) -> list[pa.Array]:
        ids, = encoder(texts)
        return _packed(ids) + decoder(ids)

    fields = [T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())]
    return add_columns(df.select("doc_id", "text"), "text", both, fields, drop=("text",)).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, from a round trip through the sentencepiece model."""
    return piece_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), default_ranks())

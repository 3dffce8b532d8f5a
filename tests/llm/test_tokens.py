import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.bpe import decode, default_tokenizer, encode
from tidemark.llm.elias_fano import SortedNumbers
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.session import run_dir

PARTS = ["'s", "'", "s", " ", "  ", "\n", "\t", "\r", "a", "Qx", "Z9", "!'s", "é", "è", "1", "23", "!", "<|endoftext|>", "<|endo",
         "\u00a0", "\u3000", "\x1c", "\x85", "漢", "😀", ".", "'re", "_", "\x00"]


@pytest.fixture(scope="module")
def texts(spark, odd_documents):
    rng = random.Random(11)
    rows = [(i, "".join(rng.choice(PARTS) for _ in range(rng.randrange(40)))) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))


def test_ids_equal_the_tokenizers_own(texts):
    own = Tokenizer.from_file(default_tokenizer())
    rows = decode(encode(texts, default_tokenizer()), default_tokenizer(), into="back").collect()
    for row in rows:
        assert row["ids"] == own.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


def test_sorted_numbers():
    rng = np.random.default_rng(1)
    for n, most in [(0, 1), (1, 1), (1, 1 << 60), (700, 3), (3000, 1 << 40), (3000, 3000)]:
        values = np.sort(rng.integers(0, most, n))
        kept = SortedNumbers.from_bytes(SortedNumbers.of(values).to_bytes())
        assert kept.all().tolist() == values.tolist()
        assert [kept[i] for i in range(0, n, 37)] == values[::37].tolist()
    with pytest.raises(ValueError):
        SortedNumbers.of(np.array([2, 1]))


def test_files_hold_every_document_in_order(spark, texts):
    folder = run_dir(spark, "test-token-files")
    write_token_files(texts, default_tokenizer(), folder, id_bytes=2)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    own = Tokenizer.from_file(default_tokenizer())
    given = sorted(((r["doc_id"], r["text"]) for r in texts.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [r["doc_id"] for r in rows] == [doc for doc, _ in given]
    start = 0
    for row, (_, text) in zip(rows, given):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (row["start"], 4 * row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(ids), zlib.crc32(ids))
        start += row["n_tokens"]

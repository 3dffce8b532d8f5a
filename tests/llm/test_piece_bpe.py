import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tidemark.llm.piece_bpe import PATTERN, decode_pieces, default_ranks, encode_pieces, piece_digests, read_ranks

#: Letters, digits, spaces and rare characters that the texts of this test are made of; some are new in Unicode.
PARTS = ["'s", "'", "s", " ", "  ", "\n", "\t", "\r\n", "a", "The", " the", "Qx9", "é", "  ", "　", "\x1c", "\x85", "漢字", "😀", "1",
         "²", "१२", "_", "\x00", "<|endoftext|>", "࢏", "՘", "\U000323b0", "\U00011de1", "", "ſ", "!!", "abcdefgh" * 9]


@pytest.fixture(scope="module")
def own():
    ranks = {t: i for i, t in enumerate(read_ranks(default_ranks()))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts(spark, odd_documents):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choice(PARTS) for _ in range(rng.randrange(40)))) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))


def test_ids_equal_the_vocabularys_own(texts, own):
    for row in decode_pieces(encode_pieces(texts, default_ranks()), default_ranks()).collect():
        assert row["ids"] == own.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_digests(texts, own):
    given = sorted(((r["doc_id"] or -1, r["text"] or "") for r in texts.collect()))
    expected = [(doc, len(ids := own.encode_ordinary(text)), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                 hashlib.sha256(text.encode()).hexdigest()) for doc, text in given]
    found = [(r["doc_id"] or -1, *r[1:]) for r in piece_digests(texts, default_ranks()).collect()]
    assert sorted(found) == sorted(expected)


def test_parts_of_characters_unknown_ids_and_no_rows(spark, own):
    ids = own.encode_ordinary("漢")
    rows = spark.createDataFrame([(1, ids[:1]), (2, [ids[0], None, 50256, -5, *ids[1:]]), (3, None), (4, [])], "n int, ids array<int>")
    found = {r["n"]: bytes(r["decoded"]) for r in decode_pieces(rows, default_ranks()).collect()}
    assert found == {1: own.decode_bytes(ids[:1]), 2: "漢".encode(), 3: b"", 4: b""}
    assert piece_digests(spark.createDataFrame([], "doc_id long, text string"), default_ranks()).count() == 0

import pytest

#: Texts made up for the tests: none, empty, blank, short, repeated, with rare characters, and long.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a b c d e f", "x\x00y \x85 z\u3000w\u00a0v", "'s 't don't 12 34!? <|endoftext|> é è ß 漢字 😀",
             "\n\nline\n\n", "ab " * 400, "\r\n".join(["same words in every line of this text"] * 9), "q" * 5000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i if i != 3 else None, text, "mine", "yours") for i, text in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, source string, kept string"
    return spark.createDataFrame(rows + rows[-2:], schema).cache()

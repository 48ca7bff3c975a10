import os

import pytest

ODD_ROWS = [
    (1, "a b c d e f g h", "en"), (1, "a b c d e f g h", "en"),  # the same row twice
    (2, None, "en"), (3, "", None), (4, " \t\n ", "de"), (None, "no id here", "de"),
    (5, "x" * 200_000, "fr"), (6, "one two three " * 20_000, "fr"), (7, "\x00\u00e9\U0001f600 odd ###", "es"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with NULLs, repeats and long texts, and columns named like those the operators use inside."""
    schema = "doc_id bigint, text string, lang string"
    rows = spark.createDataFrame(ODD_ROWS, schema)
    return rows.selectExpr("*", "1 AS row", "'a' AS doc", "2 AS key", "3 AS n", "'b' AS label", "4 AS stratum", "5 AS kept", "6 AS `a.b`")


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None), (5, 0), (5, 1)], "doc_id bigint, quality int")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]

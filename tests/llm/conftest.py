"""Documents that the corpus operators' tests share."""

import pytest

LONG = " ".join(f"w{i % 997}x{i % 89}" for i in range(6000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, very long, tied and repeated texts, with columns that operators use inside."""
    rows = [
        (1, None, "en", None), (2, "", "en", "b"), (3, " \t\n ", None, "b"), (4, "Hello, world", "en", "a"),
        (5, "Hello, world", "en", "a"), (6, "hello, world", "de", "a"), (7, LONG, "en", "c"),
        (8, LONG + " end", "en", None), (9, f"before it {PASSAGE} after it", "fr", "a"),
        (10, f"{PASSAGE} and {PASSAGE}", "fr", "b"), (11, "é\u00a0ü ½ 𝔘 \x1c x\x0by", "fr", ""),
        (12, "1234 !!", "en", "b"), (13, "aaaa" * 100, "en", "b"), (14, "aaaa" * 90, "en", "b"),
        (15, "one two", "en", "a"), (16, "one two", "en", "a"), (4, "Hello, world", "en", "a"),
        (None, "no id here", "en", "a"),
    ]
    clash = [(*r, 7, "x", "y", b"z") for r in rows]
    return spark.createDataFrame(
        clash, "doc_id long, text string, lang string, source string, block int, hash string, id string, key binary")


@pytest.fixture(scope="session")
def some_documents(spark, tiny):
    return spark.read.parquet(f"{tiny}/documents.parquet").cache()

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for the tests: nulls, blanks, repeats, a long text and columns whose names clash."""
    words = " ".join(f"word{i % 997} of the day{i % 31}" for i in range(4000))
    rows = [
        (1, "the cat and the dog went to the market in the old town today", "en", "a", "x", "y"),
        (2, "the cat and the dog went to the market in the old town today", "en", "b", "x", "y"),
        (3, "der Hund und die Katze gingen heute auf den Markt in der alten Stadt", "de", "a", None, None),
        (4, None, "en", None, None, None), (5, "", None, "a", None, None), (6, " \n\t ", "en", "b", None, None),
        (7, "123 456 !!", None, None, None, None), (8, words, "en", "a", None, None),
        (9, "hi", None, "a", None, None), (9, "hi", None, "a", None, None),
        (None, "a row without an id that has some words", "en", "b", None, None),
        (None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

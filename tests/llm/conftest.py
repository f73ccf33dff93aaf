import pytest


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
PROSE = "the small house by the river was sold to a quiet man who wanted to read all day and write at night"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with everything missing somewhere, repeats, and a very long text; extra columns clash with results."""
    rows = [
        (1, PROSE, "en", "a", 100),
        (1, PROSE, "en", "a", 100),
        (2, None, None, None, None),
        (3, "", "en", None, 0),
        (4, " \n\t ", None, "b", 3),
        (None, PROSE + " again", "en", "b", 106),
        (None, None, None, None, None),
        (5, "x" * 300_000 + " " + PROSE * 2_000, "en", "a", None),
        (6, "ÄÖ 1 2 😀 @ + . , ;", "de", "c", 20),
        (7, PROSE, None, "c", 100),
    ]
    clashing = ["score", "id", "print", "row", "token", "tokens", "leaks", "toxicity", "quality", "probability", "personal_data", "found", "answer", "scored"]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    return frame.selectExpr("*", *(f"'mine' as {name}" for name in clashing))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)

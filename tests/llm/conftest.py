import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls, blanks, repeats, ties, a long text, and columns named like internal ones."""
    long = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [
        (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "One two", "b"), (5, "one TWO", "b"), (6, long, "a"),
        (7, long + " end", "a"), (8, f"first {passage} last", "c"), (9, f"{passage}", None), (10, "é" * 900, "c"),
        (11, "x", "a"), (12, f"{passage} {passage}", "b"), (13, "▁ odd  marks▁ 日本", "c"), (14, "One two", None),
    ]
    return spark.createDataFrame(
        [(i, t, "en" if i % 2 else None, s, len(t or ""), 1, "k", 2) for i, t, s in rows],
        "doc_id long, text string, lang string, source string, n_chars long, key int, content string, repeat int").repartition(3)

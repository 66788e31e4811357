"""Toxicity, ranked search and phrases: held-out accuracy, DuckDB statements over the same rows, and odd rows."""

from importlib.resources import files

import duckdb
import pytest
from pyspark.sql import functions as F

from vitrine.llm import collocations as phrases
from vitrine.llm.collocations import collocations
from vitrine.llm.jobs import phrase_collocations, ranked_search, toxicity_scores
from vitrine.llm.ranking import build_index, search
from vitrine.llm.toxicity import score_toxicity, train_toxicity


def stated(name, **tables):
    """Rows of a statement of the package over frames or Parquet files."""
    con = duckdb.connect()
    for table, source in tables.items():
        if isinstance(source, str):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')")
        else:
            con.register(table, source.toArrow())
    return sorted(con.execute(files("vitrine.llm").joinpath(name).read_text()).fetchall(), key=str)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture(scope="module")
def items(spark, odd_documents):
    """Made-up searches: a null, a blank, one without hits, one in two rows, one with ties, and a null id."""
    texts = [(1, None), (2, " ,;"), (3, "nothing-like-it"), (4, "ONE"), (4, "shared1 two"), (5, "word1x1 word2x2 one"), (None, "日本 x")]
    return spark.createDataFrame([(i, t, 0) for i, t in texts], "item_id long, text string, term int")


def test_ranked_search_of_the_sample(spark, root):
    want = stated("ranked_search.sql", documents=f"{root}/documents.parquet", benchmark=f"{root}/benchmark.parquet")
    assert rows(ranked_search(spark, root)) == want


@pytest.mark.parametrize("shard_terms", [4_000_000, 3_000])
def test_ranked_search_of_odd_rows(odd_documents, items, shard_terms):
    """Repeated rows, a null id and shards that are smaller than one document."""
    documents = odd_documents.union(odd_documents.where("doc_id in (4, 12)")).withColumn("doc_id", F.expr("nullif(doc_id, 13)"))
    got = rows(search(build_index(documents, shard_terms), items))
    assert got == stated("ranked_search.sql", documents=documents, benchmark=items) and len(got) > 10


def test_phrases_of_the_sample(spark, root):
    assert rows(phrase_collocations(spark, root)) == stated("collocations.sql", documents=f"{root}/documents.parquet")


@pytest.mark.parametrize("group_suffixes, block_words", [(2_000_000, 2_000_000), (900, 999)])
def test_phrases_of_odd_rows(odd_documents, monkeypatch, group_suffixes, block_words):
    """Frequent phrases whose suffixes are in one group or in many, and a text that is longer than a block."""
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
    text = " ".join(f"new york{i % 3 * '!'} New York city  hall\tof\x0bthe the the the {i % 7}" for i in range(400))
    documents = odd_documents.select("text", "lang").union(odd_documents.selectExpr(f"'{text}'", "lang").limit(9))
    got = rows(collocations(documents, group_suffixes=group_suffixes))
    assert got == stated("collocations.sql", documents=documents) and len(got) > 20


def test_toxicity_of_held_out_texts(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity_scores(spark, root).join(labels, "doc_id").where("held_out")
    share = dict(scored.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert share[0] < 0.05 and share[1] > 0.6


def test_toxicity_without_examples(odd_documents):
    """Null and blank texts get the score of texts without n-grams; a single label gives its smoothed share."""
    labels = odd_documents.select("doc_id", F.lit(0).alias("label"))
    assert [r.score for r in score_toxicity(odd_documents, train_toxicity(odd_documents, labels)).collect()] == pytest.approx([1 / 16] * 14)
    assert {r.score for r in score_toxicity(odd_documents, train_toxicity(odd_documents, labels.limit(0))).collect()} == {0.5}
    often = odd_documents.crossJoin(odd_documents.sparkSession.range(20))
    both = train_toxicity(often, odd_documents.select("doc_id", F.col("text").contains("shared").cast("int").alias("label")))
    got = {r.doc_id: r.score for r in score_toxicity(odd_documents, both).collect()}
    assert len(got) == 14 and got[1] == got[2] and min(got[8], got[9], got[12]) > max(got[6], got[11])


def test_empty_tables(odd_documents, items):
    empty = odd_documents.limit(0)
    assert collocations(empty).count() == 0
    assert search(build_index(empty), items).count() == search(build_index(odd_documents), items.limit(0)).count() == 0
    assert score_toxicity(empty, train_toxicity(empty, empty.withColumn("label", F.lit(1)))).count() == 0

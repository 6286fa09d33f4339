"""Source comparison and ranked search against their SQL statements, on tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from compare import assert_same
from support import data_dir, duck

from segmint.llm import divergence, search
from segmint.llm.jobs import benchmark_rankings, source_differences

ODD = [None, "", "12 34 !", "x" * 200_000, "Été été ÉTÉ 日本語 a1b2", "same words here", "same words here", "the " * 50_000]


def tables(docs, benchmark=None):
    """DuckDB views of the two tables."""
    import duckdb

    con = duckdb.connect()
    con.register("documents_df", docs.toPandas())
    con.execute("CREATE VIEW documents AS SELECT * FROM documents_df")
    if benchmark is not None:
        con.register("benchmark_df", benchmark.toPandas())
        con.execute("CREATE VIEW benchmark AS SELECT * FROM benchmark_df")
    return con


@pytest.fixture(scope="module")
def docs(spark):
    """Documents of two languages, one with a source that holds most rows, and extra columns of clashing names."""
    rng = random.Random(21)
    vocabulary = ["".join(rng.choices("abcdéñ", k=rng.randint(1, 30))) for _ in range(120)]
    rows = []
    for i in range(300):
        words = rng.choices(vocabulary[: 40 + i % 80], k=rng.randint(0, 60))
        rows.append((i, " ".join(w.upper() if w < "b" else w for w in words), ["aa", "bb", None][i % 7 % 3],
                     "big" if i % 2 else f"s{i % 5}"))
    rows += [(1000 + i, text, "odd", None) for i, text in enumerate(ODD)] + [(2000, "lonely", "cc", "s1")]
    return spark.createDataFrame([(*r, 1, 2, "k") for r in rows],
                                 "doc_id long, text string, lang string, source string, n long, p long, term string")


def test_source_differences_match_sql(docs):
    assert_same(divergence.source_divergence(docs), tables(docs), divergence.SOURCE_DIVERGENCE_SQL)


def test_rare_terms_are_never_written(docs, monkeypatch):
    written, write = [], divergence.materialise
    monkeypatch.setattr(divergence, "materialise", lambda df, name: (written.append((name, write(df, name))), written[-1][1])[1])
    plain = docs.selectExpr("coalesce(text, '') as text", "coalesce(lang, '') as lang", "coalesce(source, '') as source")
    kept = {(r.lang, r.term) for r in divergence.frequent_terms(plain, 10).collect()}
    terms = [(r.lang, r.term) for name, level in written if name == "prefixes" for r in level.where("term is not null").collect()]
    assert terms and set(terms) == kept


def test_many_sources_are_compared_in_blocks(docs, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 2)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 8)
    assert_same(divergence.source_divergence(docs), tables(docs), divergence.SOURCE_DIVERGENCE_SQL)


def test_source_differences_of_nothing(docs):
    assert divergence.source_divergence(docs.limit(0)).count() == 0
    few = divergence.source_divergence(docs.where("lang = 'odd' or doc_id < 3")).collect()
    assert all((r.part, r.value) == ("pair", 0) for r in few)


def test_ranking_matches_sql(spark, docs):
    items = [(i, t) for i, t in enumerate(["the x", "été 日本語", "unknownword", "", None, "same same words"])]
    items += [(100 + r.doc_id, r.text) for r in docs.where("doc_id < 40").collect()]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    con = tables(docs, benchmark)
    assert_same(search.search(docs, benchmark), con, search.RANKED_SEARCH_SQL)
    assert search.search(docs.limit(0), benchmark).count() == search.search(docs, benchmark.limit(0)).count() == 0


def test_queries_are_taken_in_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 7)
    benchmark = docs.where("doc_id < 20").selectExpr("doc_id as item_id", "text")
    assert_same(search.search(docs, benchmark), tables(docs, benchmark), search.RANKED_SEARCH_SQL)


def test_repeated_documents_are_ranked_each(spark):
    twice = spark.createDataFrame([(5, "red fox"), (5, "red fox"), (None, "red fox"), (7, "blue")], "doc_id long, text string")
    found = search.search(twice, spark.createDataFrame([(1, "fox")], "item_id long, text string")).collect()
    assert sorted((r.rank, r.doc_id) for r in found) == [(1, None), (2, 5), (3, 5)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_jobs_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(source_differences(spark, folder), duck(folder), divergence.SOURCE_DIVERGENCE_SQL)
    assert_same(benchmark_rankings(spark, folder), duck(folder), search.RANKED_SEARCH_SQL)

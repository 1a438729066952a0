"""Review jobs against their SQL statements of the same results."""

from __future__ import annotations

import pytest

from tablewise.operators import text as TX
from tablewise.operators import overlap
from tablewise.operators.reviews import latest_versions
from tablewise.operators.sampling import sample_n
from tablewise.plans import reviews as P
from tablewise.plans import streams

from .conftest import assert_same, duck

CASES = [
    (P.review_current_table, P.REVIEW_CURRENT_TABLE_SQL),
    (P.review_polarity, P.REVIEW_POLARITY_SQL),
    (P.review_word_counts, P.REVIEW_WORD_COUNTS_SQL),
    (P.review_bigram_counts, P.REVIEW_BIGRAM_COUNTS_SQL),
    (P.review_word_polarity_share, P.REVIEW_WORD_POLARITY_SHARE_SQL),
    (P.review_top_words, P.REVIEW_TOP_WORDS_SQL),
    (P.item_keywords, P.ITEM_KEYWORDS_SQL),
    (P.review_top_bigrams, P.REVIEW_TOP_BIGRAMS_SQL),
    (P.review_bigram_graph_edges, P.REVIEW_BIGRAM_GRAPH_EDGES_SQL),
    (P.review_bigram_graph_vertices, P.REVIEW_BIGRAM_GRAPH_VERTICES_SQL),
    (P.item_rating_stats, P.ITEM_RATING_STATS_SQL),
    (P.reviewer_rating_stats, P.REVIEWER_RATING_STATS_SQL),
    (P.frequent_items, P.FREQUENT_ITEMS_SQL),
    (P.frequent_item_reviewer_stats, P.FREQUENT_ITEM_REVIEWER_STATS_SQL),
    (P.item_review_histogram, P.ITEM_REVIEW_HISTOGRAM_SQL),
    (P.item_catalog_ratings, P.ITEM_CATALOG_RATINGS_SQL),
    (P.item_related_items, P.ITEM_RELATED_ITEMS_SQL),
    (P.item_page_urls, P.ITEM_PAGE_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("few,block", [(0, 30), (8, 30), (8, 2048)])
def test_related_items_in_blocks(spark, sf001, monkeypatch, few, block):
    """Reviewers of many items are counted in blocks, with the same result."""
    monkeypatch.setattr(overlap, "FEW_ITEMS", few)
    monkeypatch.setattr(overlap, "ITEM_BLOCK", block)
    monkeypatch.setattr(overlap, "MEMBERS_AT_ONCE", 50)
    assert_same(P.item_related_items(spark, sf001), duck(sf001), P.ITEM_RELATED_ITEMS_SQL)


def test_related_items_of_odd_memberships(spark):
    # Made-up memberships: repeated rows, nulls, an item that shares nothing, and a tie.
    rows = [("a", "1"), ("a", "1"), ("a", "2"), ("b", "1"), ("c", "2"), ("d", "9"), (None, "1"), ("a", None), ("d", None)]
    found = overlap.most_alike(spark.createDataFrame(rows, "item string, member string"), 1)
    assert sorted(map(tuple, found.collect())) == [("a", 1, "b", 1, 0.5), ("b", 1, "a", 1, 0.5), ("c", 1, "a", 1, 0.5)]
    assert not overlap.most_alike(spark.createDataFrame([], "item string, member string")).collect()


def test_current_table_counts(spark, sf001, tmp_path):
    for _ in range(2):  # a rerun writes the same
        n = P.review_current_table(spark, sf001, str(tmp_path)).count()
    counts = spark.read.json(f"{tmp_path}/counts").first()
    read, versions, reviews = duck(sf001).execute("SELECT count(*), count(DISTINCT (review_id, loaded_at)), count(DISTINCT review_id) FROM reviews").fetchall()[0]
    assert (counts.n_read, counts.n_collapsed, counts.n_superseded, n) == (read, read - versions, versions - reviews, reviews)


def test_stream_over_a_folder_resumes(spark, sf001, tmp_path):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    first, second = reviews.randomSplit([0.5, 0.5], 1)
    folder = f"{tmp_path}/in/reviews.parquet"
    first.repartition(3).write.parquet(folder)
    streams.review_current_stream(spark, f"{tmp_path}/in", f"{tmp_path}/state")
    second.write.mode("append").parquet(folder)
    assert_same(streams.review_current_stream(spark, f"{tmp_path}/in", f"{tmp_path}/state"), duck(sf001), P.REVIEW_CURRENT_TABLE_SQL)
    assert_same(streams.review_item_rating_stream(spark, f"{tmp_path}/in", f"{tmp_path}/state"), duck(sf001), P.ITEM_RATING_STATS_SQL)


def test_item_sample_depends_on_seed_and_keys_alone(spark, sf001):
    frequent = P.frequent_items(spark, sf001)
    known = {r.asin: r.n_reviews for r in frequent.collect()}
    n = len(known) // 2
    drawn = {r.asin: r.n_reviews for r in P.item_sample(spark, sf001, n=n).collect()}
    assert len(drawn) == n and drawn.items() <= known.items()
    again = sample_n(frequent.repartition(5, "n_reviews"), n, "asin", 42).collect()
    assert {r.asin for r in again} == set(drawn)
    assert P.item_sample(spark, sf001).count() == min(1000, len(known))


def test_text_statistics_count_the_written_tables(spark, sf0001, tmp_path):
    got = {(r.table, r.polarity): r.rows for r in P.review_text_statistics(spark, sf0001, str(tmp_path)).collect()}
    queries = {
        "word_counts": P.REVIEW_WORD_COUNTS_SQL,
        "bigram_counts": P.REVIEW_BIGRAM_COUNTS_SQL,
        "top_words": P.REVIEW_TOP_WORDS_SQL,
        "top_bigrams": P.REVIEW_TOP_BIGRAMS_SQL,
        "graph_edges": P.REVIEW_BIGRAM_GRAPH_EDGES_SQL,
        "graph_vertices": P.REVIEW_BIGRAM_GRAPH_VERTICES_SQL,
    }
    want = {(name, polarity): n for name, sql in queries.items() for polarity, n in duck(sf0001).execute(f"SELECT polarity, count(*) FROM ({sql}) GROUP BY polarity").fetchall()}
    assert got == want


def test_latest_versions_keeps_one_row_of_each_key(spark):
    # Made-up records: a later edit, an exact repeat, and a null version.
    rows = [(1, 1, "old"), (1, 2, "new"), (2, 1, "same"), (2, 1, "same"), (3, None, "undated"), (4, None, "undated"), (4, 1, "dated")]
    table = spark.createDataFrame(rows, "review_id int, loaded_at int, review_text string")
    assert sorted(r.review_text for r in latest_versions(table).collect()) == ["dated", "new", "same", "undated"]


def test_bigrams_are_counted_before_their_words_are_looked_up(spark):
    """Made-up texts: stems meet after the count, and only distinct pairs reach the dictionaries."""
    texts = spark.createDataFrame([("the cat likes cats",), ("cats like cats",), ("cat likes cats",)], "text string")
    stems = spark.createDataFrame([("cats", "cat"), ("likes", "like")], "word string, stem string")
    stop = spark.createDataFrame([("the",)], "word string")
    counts = TX.bigram_frequencies(texts, "text", [], stems, stop)
    assert {tuple(r) for r in counts.collect()} == {("cat", "like", 3), ("like", "cat", 3)}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [word1") == 2

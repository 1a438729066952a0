"""Page extraction, file round trips and the streaming current table."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewise.plans import products, reviews, snapshots, streams
from tablewise.sources.pages import parse_page
from tablewise.streaming.current_reviews import covering_runs, merged_runs, read_current, read_item_stats, run_review_stream

from .conftest import assert_same, duck, rows_of_spark

# Made-up pages for the test: nested tags, entities, a look-alike class, an
# element left open and a price range.
PAGES = [
    ('<div><span id="productTitle">  The <b>Big</b>&amp;Small\n Book </span><span class="a-color-price">$1,204.00</span></div>', "The Big&Small Book", 1204.0),
    ('<h1><span id="ebooksProductTitle">E &mdash; Book</span></h1><p class="x a-color-price y">$8 - $9</p><p class="a-color-price">$2</p>', "E — Book", 5.0),
    ('<span class="a-color-price-strike">$7</span><span class="a-color-price">Currently unavailable.</span>', None, None),
    ('<div><span id="productTitle">Open title<div>after</div></div><span id="productTitle">Second</span>', "Open titleafter", None),
    ('<span class="a-color-price"> $3</span><span class="a-color-price">$4.50</span>', None, 4.5),
    ('<span id="productTitle" class="a-color-price">$6</span>', "$6", 6.0),
]


@pytest.mark.parametrize("html,title,price", PAGES)
def test_parse_page(html, title, price):
    assert parse_page(html) == (title, price)


def test_parse_page_null():
    assert parse_page(None) == (None, None)


def test_extract_matches_parser_on_table(spark, sf001):
    got = products.product_page_extract(spark, sf001).toPandas().set_index("page_id").sort_index()
    raw = duck(sf001).execute("SELECT page_id, html FROM product_pages").fetchdf().set_index("page_id").sort_index()
    want = [parse_page(h) for h in raw.html]
    assert [t for t, _ in want] == [None if pd.isna(t) else t for t in got.title]
    assert len(got) == len(raw)


def test_catalog_latest_successful_page(spark, sf001):
    cat = products.product_catalog_build(spark, sf001).toPandas()
    pages = duck(sf001).execute(
        "SELECT asin, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM product_pages WHERE http_status = 200 GROUP BY asin"
    ).fetchdf()
    assert sorted(zip(cat.asin, cat.page_id)) == sorted(zip(pages.asin, pages.page_id))


def test_review_snapshot_round_trip(spark, sf001):
    assert rows_of_spark(snapshots.review_snapshot_round_trip(spark, sf001)) == rows_of_spark(reviews.review_current_table(spark, sf001))


def test_loan_csv_round_trip(spark, sf001):
    back = snapshots.loan_csv_round_trip(spark, sf001)
    assert rows_of_spark(back) == rows_of_spark(spark.read.parquet(os.path.join(sf001, "loans.parquet")))


def test_embedding_long_form(spark, sf001):
    sql = """SELECT vec_id, CAST(i AS INTEGER) AS position, CAST(embedding[i] AS DOUBLE) AS value
             FROM embeddings, range(1, len(embedding) + 1) AS r(i)"""
    assert_same(snapshots.embedding_long_form(spark, sf001), duck(sf001), sql)


def test_stream_equals_batch_whatever_the_batches(spark, sf001):
    src = tempfile.mkdtemp(prefix="tablewise-stream-src-")
    raw = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    # Arrival order: loaded_at; five files become five micro-batches.
    ranked = raw.withColumn("_b", F.ntile(5).over(Window.orderBy("loaded_at", "review_id")))
    for b in range(1, 6):
        ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(src, f"part{b}"))
        os.rename(
            next(os.path.join(src, f"part{b}", n) for n in os.listdir(os.path.join(src, f"part{b}")) if n.endswith(".parquet")),
            os.path.join(src, f"batch{b}.parquet"),
        )
    root = tempfile.mkdtemp(prefix="tablewise-stream-")
    run_review_stream(spark, src, root, pattern="batch*.parquet")
    run_review_stream(spark, src, root, pattern="batch*.parquet")
    assert rows_of_spark(read_current(spark, root)) == rows_of_spark(reviews.review_current_table(spark, sf001))
    assert_same(read_item_stats(spark, root), duck(sf001), reviews.ITEM_RATING_STATS_SQL)


def test_stream_jobs_on_table(spark, sf001):
    assert rows_of_spark(streams.review_current_stream(spark, sf001)) == rows_of_spark(reviews.review_current_table(spark, sf001))
    assert_same(streams.review_item_rating_stream(spark, sf001), duck(sf001), reviews.ITEM_RATING_STATS_SQL)


def test_stream_goes_on_with_new_files_of_a_folder(spark):
    """A later call reads only what has arrived since; an edit withdraws the rating it replaces."""
    base, root = tempfile.mkdtemp(prefix="tablewise-stream-src-"), tempfile.mkdtemp(prefix="tablewise-stream-")
    rest = ["'A' as reviewer_id", "'' as summary", "'' as review_text", "array(0, 0) as helpful", "timestamp'2024-01-01' as review_time"]

    def deliver(rows):
        table = spark.createDataFrame(rows, "review_id bigint, asin string, overall double, at bigint")
        table.selectExpr("review_id", "asin", "overall", *rest, "timestamp_seconds(at) as loaded_at").write.mode("append").parquet(os.path.join(base, "reviews.parquet"))

    deliver([(1, "x", 5.0, 10), (2, "x", None, 10), (3, "y", 1.0, 10)])
    assert {r["asin"]: tuple(r)[1:] for r in streams.review_item_rating_stream(spark, base, root).collect()} == {"x": (2, 1, 5.0), "y": (1, 1, 1.0)}
    deliver([(1, "x", 2.0, 20), (3, "y", 4.0, 5), (3, "y", 1.0, 10), (2, "z", 3.0, 30)])
    assert {r["asin"]: tuple(r)[1:] for r in streams.review_item_rating_stream(spark, base, root).collect()} == {"x": (1, 1, 2.0), "y": (1, 1, 1.0), "z": (1, 1, 3.0)}
    assert sorted((r["review_id"], r["overall"]) for r in streams.review_current_stream(spark, base, root).collect()) == [(1, 2.0), (2, 3.0), (3, 1.0)]
    assert sorted(os.listdir(os.path.join(root, "reviews"))) == ["run=0", "run=1"]
    first = min(Path(base, "reviews.parquet").glob("*.parquet"))
    first.write_bytes(first.read_bytes() + b"x")
    with pytest.raises(ValueError, match=f"{first.name} has changed"):
        streams.review_current_stream(spark, base, root)


def test_runs_cover_all_batches():
    """The runs read before a batch cover every earlier batch once, and there are few of them."""
    covers = {}
    for batch in range(300):
        before = covering_runs(batch)
        assert sorted(b for run in before for b in covers[run]) == list(range(batch)) and len(before) <= batch.bit_length()
        covers[batch] = [batch, *(b for run in merged_runs(batch) for b in covers[run])]


def test_stream_of_a_replaced_table(spark, sf0001, sf001):
    """A table that is written anew gives its new rows."""
    base = tempfile.mkdtemp(prefix="tablewise-stream-src-")
    for folder in (sf001, sf0001):
        shutil.copyfile(os.path.join(folder, "reviews.parquet"), os.path.join(base, "reviews.parquet"))
        assert rows_of_spark(streams.review_current_stream(spark, base)) == rows_of_spark(reviews.review_current_table(spark, folder))


def test_stream_writes_long_records_once(spark):
    """Made-up reviews in four deliveries: later merges rewrite keys and ratings, but never the texts."""
    base, root = tempfile.mkdtemp(prefix="tablewise-stream-src-"), tempfile.mkdtemp(prefix="tablewise-stream-")
    rest = ["'x' as asin", "'A' as reviewer_id", "4D as overall", "'' as summary", "'made up' as review_text", "array(0, 0) as helpful", "timestamp'2024-01-01' as review_time"]
    for at in range(4):
        rows = spark.range(10 * at, 10 * at + 15).selectExpr("id as review_id", *rest, f"timestamp_seconds({at}) as loaded_at")
        rows.write.mode("append").parquet(os.path.join(base, "reviews.parquet"))
        current = streams.review_current_stream(spark, base, root)
        assert sorted(r["review_id"] for r in current.collect()) == list(range(10 * at + 15))
    written = [spark.read.parquet(str(run)) for run in Path(root).glob("*/run=*")]
    assert sum(t.where("review_text is not null").count() for t in written if "review_text" in t.columns) == 4 * 15

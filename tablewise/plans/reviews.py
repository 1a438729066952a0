"""Review jobs: the current table, polarity, rating statistics and word statistics.

Every job takes the folder holding the tables and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import reviews as R
from tablewise.operators import text as TX
from tablewise.operators.overlap import most_alike
from tablewise.operators.relational import enrich_left, keep_keys, stack_tables
from tablewise.operators.sampling import sample_n
from tablewise.session import job_dir, materialize, saved
from tablewise.sources.tables import read_table


def current_reviews(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    """The current review table: per review_id, the latest delivered version.

    With ``cols``, only those columns (besides review_id and loaded_at) are
    carried through the deduplication, so the parquet scan reads just them;
    the version chosen per review is the same either way.
    """
    records = read_table(spark, base, "reviews")
    if cols is not None:
        records = records.select(*dict.fromkeys(["review_id", "loaded_at", *cols]))
    return R.latest_versions(records)


def polarized_reviews(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    return R.rating_polarity(current_reviews(spark, base, None if cols is None else ["overall", *cols]))


def review_current_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the current table and its counts under ``out``; returns the written table.

    The counts are of records read, of those that repeat a delivered version,
    and of versions that a later one supersedes. A rerun writes the same again.
    """
    out = out or job_dir(spark, "review_current_table")
    records = read_table(spark, base, "reviews")
    R.latest_versions(records).select(*R.REVIEW_COLUMNS).write.mode("overwrite").parquet(f"{out}/current")
    R.delivery_counts(records).write.mode("overwrite").json(f"{out}/counts")
    return spark.read.schema(records.schema).parquet(f"{out}/current").select(*R.REVIEW_COLUMNS)


def review_polarity(spark: SparkSession, base: str) -> DataFrame:
    return polarized_reviews(spark, base, []).select("review_id", "overall", "polarity")


def review_word_counts(spark: SparkSession, base: str) -> DataFrame:
    return TX.word_frequencies(
        polarized_reviews(spark, base, ["review_text"]), "review_text", ["polarity"], read_table(spark, base, "word_stems"), read_table(spark, base, "stop_words")
    )


def review_bigram_counts(spark: SparkSession, base: str) -> DataFrame:
    return TX.bigram_frequencies(
        polarized_reviews(spark, base, ["review_text"]), "review_text", ["polarity"], read_table(spark, base, "word_stems"), read_table(spark, base, "stop_words")
    )


def review_top_words(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return TX.top_terms(review_word_counts(spark, base), ["polarity"], ["word"], n)


def review_top_bigrams(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    return TX.top_terms(review_bigram_counts(spark, base), ["polarity"], ["word1", "word2"], n)


def review_bigram_graph_edges(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return TX.bigram_graph_edges(review_bigram_counts(spark, base), ["polarity"], n)


def review_bigram_graph_vertices(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return TX.bigram_graph_vertices(review_bigram_graph_edges(spark, base, n), ["polarity"])


POLARITY_LEVELS = {"negative": -1, "neutral": 0, "positive": 1}


def review_word_polarity_share(spark: SparkSession, base: str) -> DataFrame:
    """Per cleaned word, its count in negative, neutral and positive reviews
    and the share of its uses in each: the words whose uses lean to one side
    are those that separate low from high ratings."""
    tokens = TX.clean_words(
        polarized_reviews(spark, base, ["review_text"]), "review_text", ["polarity"], read_table(spark, base, "word_stems"), read_table(spark, base, "stop_words")
    )
    return TX.group_shares(tokens, ["word"], "polarity", POLARITY_LEVELS)


def item_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.rating_stats(current_reviews(spark, base, ["asin", "overall"]), "asin")


def item_catalog_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every listed title and price of an item beside the item's mean rating and number of current reviews."""
    listed = read_table(spark, base, "book_info").select("asin", "title", "price").distinct()
    found = enrich_left(listed, item_rating_stats(spark, base), "asin")
    return found.select("asin", "title", "price", F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"), "mean_rating")


def reviewer_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.rating_stats(current_reviews(spark, base, ["reviewer_id", "overall"]), "reviewer_id")


def frequent_items(spark: SparkSession, base: str, min_count: int = 20) -> DataFrame:
    return R.frequent_keys(current_reviews(spark, base, ["asin"]), "asin", min_count)


def frequent_item_reviewer_stats(spark: SparkSession, base: str, min_count: int = 20) -> DataFrame:
    """Whole-history stats of reviewers with a review of a frequent item."""
    cur = current_reviews(spark, base, ["asin", "reviewer_id", "overall"])
    frequent = saved(R.frequent_keys(cur, "asin", min_count).select("asin"), "frequent_items")
    reviewers = keep_keys(cur, frequent, "asin").select("reviewer_id").distinct()
    return keep_keys(R.rating_stats(cur, "reviewer_id"), reviewers, "reviewer_id")


def item_review_histogram(spark: SparkSession, base: str) -> DataFrame:
    return R.count_histogram(current_reviews(spark, base, ["asin"]), "asin")


def item_sample(spark: SparkSession, base: str, n: int = 1000, seed: int = 42, min_count: int = 20) -> DataFrame:
    """Exactly min(n, frequent items) frequent items, drawn by a seeded key hash."""
    return sample_n(R.frequent_keys(current_reviews(spark, base, ["asin"]), "asin", min_count), n, "asin", seed)


def review_text_statistics(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Word and bigram counts, top-term tables and bigram graphs per polarity,
    each written under ``out``; returns the row count of every written table
    per polarity."""
    out = out or job_dir(spark, "review_text_statistics")
    pol = materialize(polarized_reviews(spark, base, ["review_text"]).select("review_id", "polarity", "review_text"))
    stems, stop = read_table(spark, base, "word_stems"), read_table(spark, base, "stop_words")
    TX.word_frequencies(pol, "review_text", ["polarity"], stems, stop).write.mode("overwrite").parquet(f"{out}/word_counts")
    TX.bigram_frequencies(pol, "review_text", ["polarity"], stems, stop).write.mode("overwrite").parquet(f"{out}/bigram_counts")
    words = spark.read.parquet(f"{out}/word_counts")
    pairs = spark.read.parquet(f"{out}/bigram_counts")
    TX.top_terms(words, ["polarity"], ["word"], 100).write.mode("overwrite").parquet(f"{out}/top_words")
    TX.top_terms(pairs, ["polarity"], ["word1", "word2"], 30).write.mode("overwrite").parquet(f"{out}/top_bigrams")
    TX.bigram_graph_edges(pairs, ["polarity"], 20).write.mode("overwrite").parquet(f"{out}/graph_edges")
    edges = spark.read.parquet(f"{out}/graph_edges")
    TX.bigram_graph_vertices(edges, ["polarity"]).write.mode("overwrite").parquet(f"{out}/graph_vertices")
    names = ["word_counts", "bigram_counts", "top_words", "top_bigrams", "graph_edges", "graph_vertices"]
    parts = [spark.read.parquet(f"{out}/{t}").groupBy("polarity").agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(t)) for t in names]
    return stack_tables(parts).select("table", "polarity", "rows")


def item_keywords(spark: SparkSession, base: str, n: int = 10, min_count: int = 3) -> DataFrame:
    """The n words that set each item's reviews apart from those of other items, by tf-idf."""
    counts = TX.word_frequencies(current_reviews(spark, base, ["asin", "review_text"]), "review_text", ["asin"], read_table(spark, base, "word_stems"), read_table(spark, base, "stop_words"))
    return TX.keywords(saved(counts, "item_words"), "asin", "word", n, min_count)


def item_related_items(spark: SparkSession, base: str, n: int = 10, min_count: int = 20) -> DataFrame:
    """The n frequent items whose reviewers overlap most with those of each frequent item."""
    reviewed = saved(current_reviews(spark, base, ["asin", "reviewer_id"]).select("asin", "reviewer_id"), "reviewed_items")
    kept = keep_keys(reviewed, R.frequent_keys(reviewed, "asin", min_count), "asin")
    found = most_alike(kept.select(F.col("asin").alias("item"), F.col("reviewer_id").alias("member")), n)
    return found.withColumnsRenamed({"item": "asin", "related": "related_asin"})


def item_page_urls(spark: SparkSession, base: str, prefix: str = "https://shop.example.com/dp/") -> DataFrame:
    return R.page_urls(read_table(spark, base, "reviews"), "asin", prefix)


CURRENT_REVIEWS_CTE = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn FROM reviews
  ) WHERE rn = 1
), pol AS (
  SELECT *, CAST(CASE WHEN overall IN (1, 2) THEN -1 WHEN overall = 3 THEN 0 ELSE 1 END AS INTEGER) AS polarity FROM cur
), stop AS (
  SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE word IS NOT NULL
), toks AS (
  SELECT review_id, polarity,
         lower(replace(unnest(regexp_extract_all(coalesce(review_text, ''), '[\\p{L}\\p{N}]+(?:[''\\x{2019}][\\p{L}\\p{N}]+)*')), '’', '''')) AS word
  FROM pol
)
"""

REVIEW_CURRENT_TABLE_SQL = CURRENT_REVIEWS_CTE + "SELECT review_id, asin, reviewer_id, overall, summary, review_text, helpful, review_time, loaded_at FROM cur"

ITEM_CATALOG_RATINGS_SQL = CURRENT_REVIEWS_CTE + """
SELECT b.asin, b.title, b.price, coalesce(s.n, 0) AS n_reviews, s.mean_rating
FROM (SELECT DISTINCT asin, title, price FROM book_info) b
LEFT JOIN (SELECT asin, count(*) AS n, avg(overall) AS mean_rating FROM cur GROUP BY asin) s USING (asin)
"""

REVIEW_POLARITY_SQL = CURRENT_REVIEWS_CTE + "SELECT review_id, overall, polarity FROM pol"

REVIEW_WORD_COUNTS_SQL = CURRENT_REVIEWS_CTE + """
, stemmed AS (
  SELECT t.polarity, coalesce(s.stem, t.word) AS word FROM toks t LEFT JOIN word_stems s ON s.word = t.word
)
SELECT polarity, word, CAST(count(*) AS BIGINT) AS n FROM stemmed
WHERE word NOT IN (SELECT word FROM stop)
GROUP BY polarity, word
"""

ITEM_KEYWORDS_SQL = CURRENT_REVIEWS_CTE + """
, counts AS (
  SELECT c.asin, coalesce(s.stem, t.word) AS word, count(*) AS n
  FROM toks t JOIN cur c USING (review_id) LEFT JOIN word_stems s ON s.word = t.word
  WHERE coalesce(s.stem, t.word) NOT IN (SELECT word FROM stop)
  GROUP BY 1, 2
), weighed AS (
  SELECT asin, word, n, n / sum(n) OVER (PARTITION BY asin)
         * ln((SELECT count(DISTINCT asin) FROM counts) / count(*) OVER (PARTITION BY word)) AS w
  FROM counts
), ranked AS (
  SELECT asin, word, n, round_even(w * 1e12, 0) / 1e12 AS tf_idf,
         row_number() OVER (PARTITION BY asin ORDER BY round_even(w * 1e12, 0) DESC, word) AS rank
  FROM weighed WHERE n >= 3 AND round_even(w * 1e12, 0) > 0
)
SELECT asin, CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n, tf_idf FROM ranked WHERE rank <= 10
"""

ITEM_RELATED_ITEMS_SQL = CURRENT_REVIEWS_CTE + """
, freq AS (SELECT asin FROM cur GROUP BY asin HAVING count(*) >= 20),
readers AS (SELECT DISTINCT asin, reviewer_id FROM cur JOIN freq USING (asin) WHERE reviewer_id IS NOT NULL),
sizes AS (SELECT asin, count(*) AS size FROM readers GROUP BY asin),
pairs AS (
  SELECT a.asin, b.asin AS related_asin, count(*) AS n_shared
  FROM readers a JOIN readers b ON a.reviewer_id = b.reviewer_id AND a.asin <> b.asin
  GROUP BY 1, 2
), alike AS (
  SELECT p.*, n_shared / (s.size + r.size - n_shared) AS similarity
  FROM pairs p JOIN sizes s USING (asin) JOIN sizes r ON r.asin = p.related_asin
)
SELECT asin, CAST(rank AS INTEGER) AS rank, related_asin, CAST(n_shared AS BIGINT) AS n_shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, related_asin) AS rank FROM alike)
WHERE rank <= 10
"""

REVIEW_BIGRAM_COUNTS_SQL = CURRENT_REVIEWS_CTE + """
, arr AS (
  SELECT polarity,
         list_transform(regexp_extract_all(coalesce(review_text, ''), '[\\p{L}\\p{N}]+(?:[''\\x{2019}][\\p{L}\\p{N}]+)*'),
                        lambda x: lower(replace(x, '’', ''''))) AS w
  FROM pol
), pairs AS (
  SELECT polarity, w[i] AS word1, w[i + 1] AS word2
  FROM arr, range(1, len(w)) AS r(i)
), kept AS (
  SELECT * FROM pairs WHERE word1 NOT IN (SELECT word FROM stop) AND word2 NOT IN (SELECT word FROM stop)
)
SELECT k.polarity, coalesce(s1.stem, k.word1) AS word1, coalesce(s2.stem, k.word2) AS word2, CAST(count(*) AS BIGINT) AS n
FROM kept k LEFT JOIN word_stems s1 ON s1.word = k.word1 LEFT JOIN word_stems s2 ON s2.word = k.word2
GROUP BY ALL
"""

REVIEW_WORD_POLARITY_SHARE_SQL = (
    "WITH counts AS ("
    + REVIEW_WORD_COUNTS_SQL
    + """), wide AS (
  SELECT word,
         CAST(coalesce(sum(n) FILTER (WHERE polarity = -1), 0) AS BIGINT) AS n_negative,
         CAST(coalesce(sum(n) FILTER (WHERE polarity = 0), 0) AS BIGINT) AS n_neutral,
         CAST(coalesce(sum(n) FILTER (WHERE polarity = 1), 0) AS BIGINT) AS n_positive,
         CAST(sum(n) AS BIGINT) AS n
  FROM counts GROUP BY word
)
SELECT word, n_negative, n_neutral, n_positive, n,
       n_negative / n AS negative_share, n_neutral / n AS neutral_share, n_positive / n AS positive_share
FROM wide
"""
)

REVIEW_TOP_WORDS_SQL = (
    "WITH counts AS ("
    + REVIEW_WORD_COUNTS_SQL
    + """)
SELECT polarity, CAST(position AS INTEGER) AS position, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY n DESC, word) AS position FROM counts WHERE n >= 3
) WHERE position <= 100
"""
)

REVIEW_TOP_BIGRAMS_SQL = (
    "WITH counts AS ("
    + REVIEW_BIGRAM_COUNTS_SQL
    + """)
SELECT polarity, CAST(position AS INTEGER) AS position, word1, word2, n FROM (
  SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY n DESC, word1, word2) AS position FROM counts WHERE n >= 3
) WHERE position <= 30
"""
)

REVIEW_BIGRAM_GRAPH_EDGES_SQL = (
    "WITH counts AS ("
    + REVIEW_BIGRAM_COUNTS_SQL
    + """)
SELECT polarity, word1, word2, n FROM (
  SELECT *, rank() OVER (PARTITION BY polarity ORDER BY n DESC) AS rk FROM counts
) WHERE rk <= 20
"""
)

REVIEW_BIGRAM_GRAPH_VERTICES_SQL = (
    "WITH edges AS ("
    + REVIEW_BIGRAM_GRAPH_EDGES_SQL
    + """), ends AS (
  SELECT polarity, word1 AS word, 1 AS o, 0 AS i FROM edges
  UNION ALL
  SELECT polarity, word2 AS word, 0 AS o, 1 AS i FROM edges
)
SELECT polarity, word, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM ends GROUP BY polarity, word
"""
)

ITEM_RATING_STATS_SQL = CURRENT_REVIEWS_CTE + """
SELECT asin, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(overall) AS BIGINT) AS n_rated, avg(overall) AS mean_rating
FROM cur GROUP BY asin
"""

REVIEWER_RATING_STATS_SQL = CURRENT_REVIEWS_CTE + """
SELECT reviewer_id, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(overall) AS BIGINT) AS n_rated, avg(overall) AS mean_rating
FROM cur GROUP BY reviewer_id
"""

FREQUENT_ITEMS_SQL = CURRENT_REVIEWS_CTE + """
SELECT asin, CAST(count(*) AS BIGINT) AS n_reviews FROM cur GROUP BY asin HAVING count(*) >= 20
"""

FREQUENT_ITEM_REVIEWER_STATS_SQL = CURRENT_REVIEWS_CTE + """
, freq AS (SELECT asin FROM cur GROUP BY asin HAVING count(*) >= 20)
SELECT reviewer_id, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(overall) AS BIGINT) AS n_rated, avg(overall) AS mean_rating
FROM cur
WHERE reviewer_id IN (SELECT reviewer_id FROM cur WHERE asin IN (SELECT asin FROM freq))
GROUP BY reviewer_id
"""

ITEM_REVIEW_HISTOGRAM_SQL = CURRENT_REVIEWS_CTE + """
SELECT n_reviews, CAST(count(*) AS BIGINT) AS n_items FROM (SELECT asin, CAST(count(*) AS BIGINT) AS n_reviews FROM cur GROUP BY asin)
GROUP BY n_reviews
"""

ITEM_PAGE_URLS_SQL = "SELECT DISTINCT asin, 'https://shop.example.com/dp/' || asin AS url FROM reviews"

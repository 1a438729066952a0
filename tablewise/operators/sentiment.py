"""Lexicon sentiment of review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.text import words
from tablewise.operators.text import clean_words


def _lexicon(lexicon: DataFrame) -> DataFrame:
    return lexicon.select(F.col("word").alias("_lw"), F.col("score").cast("double").alias("_score")).dropDuplicates(["_lw"])


def document_sentiment(reviews: DataFrame, lexicon: DataFrame, text: str = "review_text", key: str = "review_id") -> DataFrame:
    """Score and magnitude of each review from the words that the lexicon scores.

    Each matching occurrence contributes s = score / 5; score is the mean of s,
    magnitude the sum of |s|, both 0 when nothing matches. A review's words sit
    in one partition, so one row per review reaches the only shuffle.
    """
    lex = _lexicon(lexicon)
    ids = [key, "asin", "reviewer_id", "overall"]
    spoken = reviews.select(*ids, F.explode_outer(words(F.col(text))).alias("word"))
    scored = spoken.join(lex, spoken["word"] == lex["_lw"], "left").withColumn("_s", F.col("_score") / F.lit(5.0))
    return scored.groupBy(*ids).agg(
        F.coalesce(F.avg("_s"), F.lit(0.0)).alias("score"), F.coalesce(F.sum(F.abs("_s")), F.lit(0.0)).alias("magnitude")
    )


def pair_sentiment(
    reviews: DataFrame,
    lexicon: DataFrame,
    stems: DataFrame,
    stop_words: DataFrame,
    keys: tuple[str, str] = ("asin", "reviewer_id"),
    text: str = "review_text",
) -> DataFrame:
    """Mean lexicon score of the cleaned words of each (item, reviewer) pair.

    n_words counts kept occurrences, n_scored those with a score; overall is
    the rating of the pair's review with the smallest review_id. Pairs whose
    texts leave no word have no row.
    """
    k = list(keys)
    lex = _lexicon(lexicon)
    kept = clean_words(reviews, text, k, stems, stop_words)
    scored = kept.join(lex, kept["word"] == lex["_lw"], "left")
    agg = scored.groupBy(*k).agg(
        F.avg("_score").alias("sentiment"),
        F.count(F.lit(1)).alias("n_words"),
        F.count("_score").alias("n_scored"),
    )
    first = reviews.groupBy(*k).agg(F.min_by("overall", "review_id").alias("overall"))
    return agg.join(first, k, "inner").select(*k, "sentiment", "n_words", "n_scored", "overall")

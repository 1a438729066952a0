"""Word and bigram statistics over a text column.

Tokens are produced by a generator inside each partition; dictionaries
(stems, stop words) are plain joins, which Spark broadcasts while small; counts use a
partial (map-side) aggregate before the shuffle, and per-group top-k
filters are planned as window group limits, so no task ever holds a
whole group's vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.numeric import round_half_even
from tablewise.functions.text import adjacent_pairs, clean_label, words
from tablewise.session import saved


def tokenize(df: DataFrame, text: str, keep: list[str], out: str = "word") -> DataFrame:
    """One row per word occurrence of the text column, with the kept columns."""
    return df.select(*keep, F.explode(words(F.col(text))).alias(out))


def bigrams(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per pair of consecutive words, formed before any word is removed."""
    # A column of its own, because the pairs refer to it several times.
    split = df.select(*keep, words(F.col(text)).alias("_words"))
    pairs = split.select(*keep, F.explode(adjacent_pairs(F.col("_words"))).alias("_p"))
    return pairs.select(*keep, F.col("_p.word1").alias("word1"), F.col("_p.word2").alias("word2"))


def stop_list(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Stop words trimmed and lower-cased, each once."""
    return stop_words.select(clean_label(F.col(col)).alias("_stop")).filter(F.col("_stop").isNotNull()).distinct()


def stem_words(tokens: DataFrame, stems: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each listed column by its stem where the dictionary has the word."""
    lookup = stems.select(F.col("word").alias("_w"), F.col("stem").alias("_s")).dropDuplicates(["_w"])
    out = tokens
    for c in cols:
        out = (
            out.join(lookup, out[c] == lookup["_w"], "left")
            .withColumn(c, F.coalesce(F.col("_s"), F.col(c)))
            .drop("_w", "_s")
        )
    return out


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any listed column is a stop word."""
    stop = stop_list(stop_words)
    out = tokens
    for c in cols:
        out = out.join(stop, out[c] == stop["_stop"], "left_anti")
    return out


def clean_words(df: DataFrame, text: str, keep: list[str], stems: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenize, stem, then remove stop words."""
    return remove_stop_words(stem_words(tokenize(df, text, keep), stems, ["word"]), stop_words, ["word"])


def clean_bigrams(df: DataFrame, text: str, keep: list[str], stems: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Pair words, remove pairs holding a stop word, then stem both words."""
    pairs = remove_stop_words(bigrams(df, text, keep), stop_words, ["word1", "word2"])
    return stem_words(pairs, stems, ["word1", "word2"])


def word_frequencies(df: DataFrame, text: str, by: list[str], stems: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Occurrences of each cleaned word per group.

    Words are counted as written first, so that each is looked up once.
    """
    written = tokenize(df, text, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))
    cleaned = remove_stop_words(stem_words(written, stems, ["word"]), stop_words, ["word"])
    return cleaned.groupBy(*by, "word").agg(F.sum("n").alias("n"))


def bigram_frequencies(df: DataFrame, text: str, by: list[str], stems: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Occurrences of each cleaned ordered word pair per group.

    Pairs are counted as written first, so that the words of each are looked up once.
    """
    pair = [*by, "word1", "word2"]
    written = bigrams(df, text, by).groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    cleaned = stem_words(remove_stop_words(written, stop_words, ["word1", "word2"]), stems, ["word1", "word2"])
    return cleaned.groupBy(*pair).agg(F.sum("n").alias("n"))


def group_shares(tokens: DataFrame, terms: list[str], group: str, levels: dict[str, int]) -> DataFrame:
    """Per term: its count under each named group level, its total count and
    each level's share of that total.

    One aggregate keyed by the term alone, with conditional counts, so
    counts combine map-side before the single shuffle and a very frequent
    term costs one partial row per task.
    """
    g = F.col(group)
    counts = [F.count(F.when(g == v, F.lit(1))).alias(f"n_{name}") for name, v in levels.items()]
    agg = tokens.groupBy(*terms).agg(*counts, F.count(F.lit(1)).alias("n"))
    shares = [(F.col(f"n_{name}") / F.col("n")).alias(f"{name}_share") for name in levels]
    return agg.select(*terms, *[f"n_{name}" for name in levels], "n", *shares)


def top_terms(counts: DataFrame, by: list[str], terms: list[str], n: int, min_count: int = 3) -> DataFrame:
    """Per group, the n most frequent terms seen at least min_count times,
    ordered by count descending then the terms, with a 1-based position."""
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), *[F.col(t).asc() for t in terms])
    ranked = counts.filter(F.col("n") >= min_count).withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= n).select(*by, "position", *terms, "n")


def keywords(counts: DataFrame, by: str, term: str, n: int, min_count: int = 3) -> DataFrame:
    """Per group, the n terms with the highest tf-idf (above 0) among those seen at least min_count times.

    counts has each group's terms with their number n. Ties go by the term. A
    term's number of groups is counted before it is joined, so that one found
    in every group is spread over tasks.
    """
    groups = counts.groupBy(by).agg(F.sum("n").alias("_all"))
    groups = saved(groups, "term_groups")
    spread = saved(counts.groupBy(term).agg(F.count(F.lit(1)).alias("_groups")), "term_spread")
    idf = F.ln(F.lit(float(groups.count())) / F.col("_groups"))
    weighed = counts.where(F.col("n") >= min_count).join(spread, term).join(groups, by).withColumn("tf_idf", round_half_even(F.col("n") / F.col("_all") * idf, 12))
    best = Window.partitionBy(by).orderBy(F.desc("tf_idf"), term)
    return weighed.where("tf_idf > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(by, "rank", term, "n", "tf_idf")


def top_n_with_ties(df: DataFrame, n: int, value: str, by: list[str], out: str = "rank") -> DataFrame:
    """Rows whose value is beaten by fewer than n rows of their group."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return df.withColumn(out, F.rank().over(w)).filter(F.col(out) <= n)


def bigram_graph_edges(counts: DataFrame, by: list[str], n: int = 20) -> DataFrame:
    """Per group, the edges word1 -> word2 of the n most frequent pairs, ties kept."""
    return top_n_with_ties(counts, n, "n", by).select(*by, "word1", "word2", "n")


def bigram_graph_vertices(edges: DataFrame, by: list[str]) -> DataFrame:
    """Per group, every word of the edge list with its out- and in-degree."""
    ends = edges.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col("word1").alias("word"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("word2").alias("word"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("_e"),
    )
    return ends.groupBy(*by, F.col("_e.word").alias("word")).agg(
        F.sum("_e.o").cast("bigint").alias("out_degree"), F.sum("_e.i").cast("bigint").alias("in_degree")
    )

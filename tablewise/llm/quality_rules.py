"""Quality rules whose cutoffs come with a guarantee on labelled documents.

Every statistic of a document, such as symbols per word, gets a cutoff above
which documents are rejected. A cutoff may only be used where the labelled
good documents prove, by an exact binomial test, that it rejects a small share
of good documents in that stratum. The strata and rules share the level of the
tests, so that all guarantees hold together. The cutoffs of one rule need no
further share: they are tried from the most lenient on, and where one fails,
so do all stricter ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.llm.batches import GAP
from tablewise.session import saved

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Statistic of a document and the step between its cutoffs.
RULES = {
    "symbols": ("n_symbols / n_words", 0.05),
    "repeats": ("n_repeat_words / n_words", 0.01),
    "lines": ("n_dup_lines / n_words", 0.005),
}
STEPS = 100


def repeated_words(words: Column) -> Column:
    """Words covered by runs of eight words that the array holds twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def keys(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def same_as_neighbour(order: Column) -> Column:
        def key(j: Column) -> Column:
            return F.get(order, j)["k"]

        return F.filter(order, lambda x, j: F.coalesce((j > 0) & (key(F.greatest(j - 1, F.lit(0))) == x["k"]), F.lit(False)) | F.coalesce(key(j + 1) == x["k"], F.lit(False)))

    def covered(keys: Column) -> Column:
        # Sorted by key, equal runs are neighbours; their starts, sorted, cover
        # eight words each or up to the next start.
        order = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        starts = F.array_sort(F.transform(_let(order, same_as_neighbour), lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["at"])).alias("n"), i.alias("at")),
            lambda a: a["n"],
        )

    def count(h: Column) -> Column:
        return _let(keys(h), lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(covered(k)))

    # Each word of a second run repeats an earlier word.
    may = F.size(words) - F.size(F.array_distinct(words)) >= WINDOW
    return F.when(may, _let(hashes, count)).otherwise(0)


def _rank(value: str, step: float) -> Column:
    """How many cutoffs 0, step, 2 step, ... lie below a statistic."""
    return F.ceil(F.expr(value) / step)


def _let(value: Column, body) -> Column:
    """body(value) with value worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """id, stratum, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of each row.

    Words are runs of anything but ASCII white space; a null text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(F.col("text"), "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\x0b\f\r"))) > 0)
    rows = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), text.alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", GAP), lambda w: w != ""))
    return rows.select(
        "id",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def log_factorial(n: Column) -> Column:
    """ln(n!), by Stirling's series above 20."""
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def binomial_tail(n: Column, k: Column, share: float) -> Column:
    """Chance of k or fewer successes in n trials with the given share; 1 for k above the mean.

    Terms are summed from k down; those more than twelve deviations below the
    mean are too small to change a double.
    """
    top = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(share) + (n - k) * math.log1p(-share)
    terms = F.least(k, F.ceil(12 * F.sqrt(n * share)) + 50).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), terms),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct((a["term"] * (k - i) * (1 - share) / ((n - k + i + 1) * share)).alias("term"), (a["sum"] + a["term"]).alias("sum")),
        lambda a: a["sum"],
    )
    return F.when(k > n * share, 1.0).otherwise(F.exp(top) * total)


def certified_cutoffs(measures: DataFrame, labels: DataFrame, max_rejected: float = 0.02, level: float = 0.05, price: int = 20) -> DataFrame:
    """One row per stratum with a cutoff for each rule, null where none is proven.

    labels has id and good (true or false); documents that the base rules
    reject take no part. With probability 1 - level, no stratum loses more than
    max_rejected of its good documents. Of the proven cutoffs, that with the
    most bad documents rejected is taken, each good one counting against price
    bad ones; among equals, the most lenient.
    """
    labels = labels.where("good is not null and id is not null").groupBy("id").agg(F.min("good").alias("good"))
    known = measures.where("not base_failed").join(labels, "id")
    ranks = F.array(*[F.struct(F.lit(name).alias("rule"), F.least(_rank(value, step), F.lit(STEPS)).cast("int").alias("above")) for name, (value, step) in RULES.items()])
    counts = known.select("stratum", "good", F.inline(ranks)).groupBy("stratum", "rule", "above").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))

    # A document with rank r is above the cutoffs 0 .. r - 1; cutoff r - 1 is
    # the most lenient that still rejects it.
    of_rule = Window.partitionBy("stratum", "rule")
    stricter = of_rule.orderBy(F.desc("above"))
    tried = counts.select(
        "stratum",
        "rule",
        (F.col("above") - 1).alias("step"),
        F.sum("good").over(of_rule).alias("n"),
        F.sum("good").over(stricter).alias("k"),
        F.sum("bad").over(stricter).alias("caught"),
    ).where("step >= 0")
    strata = counts.select("stratum").distinct().count()
    chance = binomial_tail(F.col("n"), F.col("k"), max_rejected / len(RULES))
    proven = tried.where(chance <= level / max(1, strata * len(RULES))).withColumn("gain", F.col("caught") - price * F.col("k")).where("gain > 0")
    best = proven.groupBy("stratum", "rule").agg(F.max_by("step", F.struct("gain", "step")).alias("step"))
    size = F.coalesce(*[F.when(F.col("rule") == name, F.lit(step)) for name, (_, step) in RULES.items()])
    return best.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first(F.col("step") * size))


def judged(measures: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """measures with kept: false if a base rule or a proven cutoff rejects the document."""
    cutoffs = saved(certified_cutoffs(measures, labels, **options).withColumnRenamed("stratum", "of"), "quality_cutoffs")
    rejected = F.lit(False)
    for name, (value, step) in RULES.items():
        rejected = rejected | F.coalesce(_rank(value, step) > F.round(F.col(name) / step), F.lit(False))
    joined = measures.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~rejected).select(*measures.columns, "kept")


def quality_verdicts(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Measures and verdict of every row of docs (doc_id, text, lang).

    labels holds doc_id and quality, 1 for good and 0 for bad. Rows with a null
    id are judged like any other. An empty table gives an empty result, and
    without labels only the base rules reject.
    """
    measures = saved(measured(docs), "quality_measures")
    good = labels.select(F.col("doc_id").alias("id"), (F.col("quality") > 0).alias("good"))
    return judged(measures, good, **options)


def without_rejected(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of docs whose document no rule rejects; rows without an id stay."""
    rejected = saved(quality_verdicts(docs, labels, **options).where("not kept").select(F.col("id").alias("doc_id")).distinct(), "quality_rejected")
    return docs.join(rejected, "doc_id", "left_anti")

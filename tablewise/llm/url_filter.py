"""URL filter: host and path rules, and a character model for what they leave open.

URLs that the rules allow and URLs that they block each train a smoothed
variable-order Markov model of characters. A URL without a rule is judged by
the mean difference of its characters' log-likelihoods under the two models,
against a cut calibrated on URLs held out from training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import saved

# Characters of a gram: one, and the context before it.
ORDER = 7
# Stands before the first character of a URL.
START = "\x02"
SMOOTHING = 4.0
HELD_OUT = 5
BINS_PER_UNIT = 100


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ://."""
    text, pattern = F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, pattern, 2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, else null.

    A rule is a host and the start of a path, like example.com/en/. It fits its
    host and all subdomains. Of equally long rules, allow goes first.
    """
    choices = []
    for rule, verdict in sorted(rules.items(), key=lambda x: (-len(x[0]), x[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        choices.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*choices)


def grams(url: Column) -> Column:
    """Each character of the URL with the characters before it, ORDER in all."""
    characters = F.split(F.concat(F.lit(START * (ORDER - 1)), url), "")
    # Shifted copies side by side: looking characters up one by one would split the URL again for each.
    shifted = F.arrays_zip(*[F.slice(characters, at + 1, F.char_length(url)).alias(f"c{at}") for at in range(ORDER)])
    return F.transform(shifted, lambda row: F.concat(*[row[f"c{at}"] for at in range(ORDER)]))


def gram_scores(counts: DataFrame) -> DataFrame:
    """gram and score, the difference of the last character's log-likelihoods.

    counts has gram and how often allowed and blocked URLs hold it. The chance
    of a character after a context is drawn towards that after the context's
    shorter ending, from one character up to whole grams, and more so where the
    context is rare; one that no URL holds leaves the shorter ending's chance.
    No key of a window or join has more rows than there are characters.
    """
    shorter = None
    for size in range(1, ORDER + 1):
        sums = counts.groupBy(F.substring("gram", ORDER - size + 1, size).alias("gram")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        if shorter is None:
            every = F.count("*").over(Window.partitionBy())
            sums = sums.withColumns({"allowed_less": 1 / every, "blocked_less": 1 / every})
        else:
            sums = sums.withColumn("ending", F.substring("gram", 2, size - 1)).join(shorter.hint("merge"), "ending")
        same = Window.partitionBy(F.substring("gram", 1, size - 1))
        chance = {name: (F.col(name) + SMOOTHING * F.col(f"{name}_less")) / (F.sum(name).over(same) + SMOOTHING) for name in ("allowed", "blocked")}
        shorter = sums.select(F.col("gram").alias("ending"), *[c.alias(f"{name}_less") for name, c in chance.items()])
    return shorter.select(F.col("ending").alias("gram"), (F.log("allowed_less") - F.log("blocked_less")).alias("score"))


def url_scores(urls: DataFrame) -> DataFrame:
    """id and score of each row of urls, which has id, distinct url and verdict (null where no rule fits).

    The table of grams grows with the URLs, so it is joined like any other.
    All joins here are by merge: Spark takes rows made from a URL to be as small
    as its compressed file, and would send hundreds of times that to every task.
    """
    train = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) > 0
    rows = urls.where("url <> ''").select("id", F.when(train, F.col("verdict")).alias("verdict"), F.explode(grams(F.col("url"))).alias("gram"))
    counts = rows.groupBy("gram").agg(F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    scores = saved(gram_scores(saved(counts, "url_grams")), "url_grams")
    return rows.select("id", "gram").hint("merge").join(scores, "gram").groupBy("id").agg(F.avg("score").alias("score"))


def calibrated_cut(scored: DataFrame) -> float | None:
    """The score that best divides held-out allowed and blocked URLs, the lowest of equals.

    The sum of both error shares counts, so it doesn't matter which kind is
    more frequent. None if either kind is missing.
    """
    known = scored.where((F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0) & F.col("verdict").isNotNull() & F.col("score").isNotNull())
    bins = known.groupBy(F.floor(F.col("score") * BINS_PER_UNIT).alias("bin")).agg(F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    below, everywhere = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    errors = F.coalesce(F.sum("allowed").over(below), F.lit(0)) / F.sum("allowed").over(everywhere) - F.coalesce(F.sum("blocked").over(below), F.lit(0)) / F.sum("blocked").over(everywhere)
    kinds = (F.sum("allowed").over(everywhere) > 0) & (F.sum("blocked").over(everywhere) > 0)
    tried = bins.select("bin", F.when(kinds, errors).alias("errors")).where("errors is not null")
    best = tried.agg(F.min_by("bin", F.struct("errors", "bin")).alias("bin")).first()
    return None if best["bin"] is None else best["bin"] / BINS_PER_UNIT


def judged_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """pages with host, path, rule, score and verdict (allow or block).

    The longest fitting rule decides, else the model. URLs that are null or
    empty have no score and are allowed, as is everything that no rule fits
    when the rules don't give examples of both kinds. Columns of these names
    are replaced.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(url_col).alias("url")).where("url is not null").distinct()
    urls = urls.withColumns({"host": host, "path": path}).withColumn("hit", longest_rule(F.col("host"), F.col("path"), rules))
    urls = saved(urls.select(F.monotonically_increasing_id().alias("id"), "url", "host", "path", "hit.rule", "hit.verdict"), "url_rules")
    scored = saved(urls.join(url_scores(urls).hint("merge"), "id", "left"), "url_scores")
    cut = calibrated_cut(scored)
    model = F.when(F.col("score") < F.lit(cut), "block").otherwise("allow")
    added = scored.select(F.col("url").alias("of_url"), "host", "path", "rule", "score", F.coalesce("verdict", model).alias("verdict"))
    rows = pages.drop("host", "path", "rule", "score", "verdict")
    found = rows.join(added.hint("merge"), rows[url_col] == added["of_url"], "left").drop("of_url")
    return found.withColumns({c: F.coalesce(c, F.lit(v)) for c, v in (("host", ""), ("path", ""), ("verdict", "allow"))})

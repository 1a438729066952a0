"""Table statistics computed in one pass: correlations, null profiles, summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long_rows(one_row: DataFrame, entries: list[tuple[list[Column], Column]], names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry without leaving the JVM."""
    structs = [F.struct(*[k.alias(n) for k, n in zip(keys, names[:-1])], v.alias(names[-1])) for keys, v in entries]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def correlation_matrix(df: DataFrame, cols: list[str], complete_only: bool = True) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, one row per pair.

    Rows missing any of the columns are dropped first. A constant column, or
    fewer than two rows, gives null. The diagonal is exactly 1 and the matrix is
    exactly symmetric, since each unordered pair is aggregated once.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if complete_only:
        data = data.dropna(how="any")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs.append(F.var_pop(c).alias(f"_v_{c}"))
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            aggs.append(F.covar_pop(a, b).alias(f"_c_{a}__{b}"))
    moments = data.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            va, vb = F.col(f"_v_{a}"), F.col(f"_v_{b}")
            ok = (F.col("_n") >= 2) & (va > 0) & (vb > 0)
            if i == j:
                value = F.when(ok, F.lit(1.0))
            else:
                x, y = (a, b) if i < j else (b, a)
                value = F.when(ok, F.try_divide(F.col(f"_c_{x}__{y}"), F.sqrt(va * vb)))
            entries.append(([F.lit(a), F.lit(b)], value.cast("double")))
    return _long_rows(moments, entries, ["var1", "var2", "correlation"])


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Missing count and share of every column, one aggregate pass."""
    cols = cols or df.columns
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    entries = [
        ([F.lit(c)], F.struct(F.col(f"_m{i}").cast("bigint").alias("m"), F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_n").cast("double")).alias("s")))
        for i, c in enumerate(cols)
    ]
    out = _long_rows(one, entries, ["column_name", "_v"])
    return out.select("column_name", F.col("_v.m").alias("n_missing"), F.col("_v.s").alias("share"))


def summarize_table(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, missing count, min, quartiles, mean and max of numeric columns.

    Exact quartiles interpolate between order statistics at p(n-1), found by
    distributed refinement (memory independent of the distinct values). The
    approximate form uses percentile_approx; its rank error is about
    1/accuracy of n.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        qs = F.lit(None).cast("array<double>") if exact else F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).cast("array<double>")
        aggs += [F.count(x).alias(f"_n{i}"), F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}"), F.avg(x).alias(f"_mu{i}"), qs.alias(f"_q{i}")]
    row = df.agg(*aggs).first()
    counts = {c: int(row[f"_n{i}"]) for i, c in enumerate(cols)}
    quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75], counts) if exact else {c: row[f"_q{i}"] or [None, None, None] for i, c in enumerate(cols)}
    rows = []
    for i, c in enumerate(cols):
        n = counts[c]
        q = quart[c] if n > 0 else [None, None, None]
        rows.append((c, n, int(row["_rows"]) - n, row[f"_lo{i}"], q[0], q[1], row[f"_mu{i}"], q[2], row[f"_hi{i}"]))
    schema = "column_name string, n bigint, n_missing bigint, min double, q1 double, median double, mean double, q3 double, max double"
    return df.sparkSession.createDataFrame(rows, schema)


def level_counts(df: DataFrame, cols: list[str], with_share: bool = True) -> DataFrame:
    """Frequency of each non-null level of each categorical column.

    The columns are unpivoted into (column, level) pairs and counted in one
    aggregate, partially combined on the map side.
    """
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])).alias("_p"))
    counts = pairs.select("_p.*").filter(F.col("level").isNotNull()).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    if not with_share:
        return counts
    total = df.count()
    return counts.select("column_name", "level", "n", F.try_divide(F.col("n").cast("double"), F.lit(float(total))).alias("share"))


# Buckets per refinement pass, largest interval collected whole, and passes
# before the last narrowed interval is handed to Spark's exact percentile.
ORDER_BUCKETS = 1024
ORDER_COLLECT_MAX = 100_000
ORDER_MAX_PASSES = 12


def _refine_pass(data: DataFrame, intervals: dict[int, tuple[str, float, float]], buckets: int) -> dict[int, list[tuple[int, int, float, float]]]:
    """Per live interval: (bucket, count, min, max) of the values inside it,
    buckets of equal width over [lo, hi]. One grouped aggregate; intervals of
    one column never overlap, so each value falls in at most one."""
    per_col: dict[str, list[tuple[int, float, float]]] = {}
    for iid, (c, lo, hi) in intervals.items():
        per_col.setdefault(c, []).append((iid, lo, hi))
    structs = []
    for c, ivs in per_col.items():
        x = F.col(c).cast("double")
        iid = None
        bucket = None
        for i, lo, hi in ivs:
            inside = x.between(F.lit(lo), F.lit(hi))
            b = F.floor((x / 2 - F.lit(lo / 2)) / F.lit(hi / 2 - lo / 2) * F.lit(buckets))
            b = F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)).cast("int")
            iid = F.when(inside, F.lit(i)) if iid is None else iid.when(inside, F.lit(i))
            bucket = F.when(inside, b) if bucket is None else bucket.when(inside, b)
        structs.append(F.struct(iid.alias("iid"), bucket.alias("b"), x.alias("x")))
    long = data.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*").filter(F.col("iid").isNotNull())
    rows = long.groupBy("iid", "b").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
    out: dict[int, list] = {i: [] for i in intervals}
    for r in rows:
        out[r.iid].append((r.b, r.n, r.lo, r.hi))
    for v in out.values():
        v.sort()
    return out


def order_statistics(df: DataFrame, ranks: dict[str, list[int]], buckets: int = ORDER_BUCKETS, collect_max: int = ORDER_COLLECT_MAX, max_passes: int = ORDER_MAX_PASSES) -> dict[str, dict[int, float]]:
    """Exact k-th smallest non-null value (0-based k) of each column, for the
    requested ranks, without sorting the table or holding it in one task.

    Each pass counts, in one map-side combined aggregate, the values of every
    unresolved rank's interval in equal-width buckets and narrows the interval
    to the bucket holding the rank (to that bucket's actual min and max). An
    interval that holds one distinct value is resolved; one with at most
    collect_max values is collected and sorted. After max_passes, a remaining
    interval goes to Spark's exact percentile over just its values.
    """
    cols = [c for c in ranks if ranks[c]]
    if not cols:
        return {}
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    row = data.agg(
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).first()
    result: dict[str, dict[int, float]] = {c: {} for c in cols}
    # A target is [column, rank, interval lo, interval hi, values below lo,
    # values inside the interval].
    pending = [[c, k, row[f"lo{i}"], row[f"hi{i}"], 0, int(row[f"n{i}"])] for i, c in enumerate(cols) for k in sorted(set(ranks[c])) if row[f"n{i}"]]
    for _ in range(max_passes + 1):
        for t in pending:
            if t[2] == t[3]:
                result[t[0]][t[1]] = t[2]
        small = [t for t in pending if t[2] != t[3] and t[5] <= collect_max]
        if small:
            _collect_small(data, small, result)
        pending = [t for t in pending if t[1] not in result[t[0]]]
        if not pending or _ == max_passes:
            break
        keys = sorted({(t[0], t[2], t[3]) for t in pending})
        hist = _refine_pass(data, dict(enumerate(keys)), buckets)
        index = {key: i for i, key in enumerate(keys)}
        for t in pending:
            seen = t[4]
            for _b, n, blo, bhi in hist[index[(t[0], t[2], t[3])]]:
                if t[1] < seen + n:
                    t[2], t[3], t[4], t[5] = blo, bhi, seen, n
                    break
                seen += n
    for c, k, lo, hi, below, n in pending:
        inside = data.filter(F.col(c).between(F.lit(lo), F.lit(hi)))
        p = (k - below) / (n - 1) if n > 1 else 0.0
        result[c][k] = inside.agg(F.percentile(F.col(c), F.lit(p)).alias("v")).first()["v"]
    return result


def _collect_small(data: DataFrame, targets: list, result: dict) -> None:
    """Resolve targets whose interval holds few values by collecting them."""
    keys = sorted({(t[0], t[2], t[3]) for t in targets})
    structs = [F.when(F.col(c).between(F.lit(lo), F.lit(hi)), F.struct(F.lit(i).alias("iid"), F.col(c).alias("x"))) for i, (c, lo, hi) in enumerate(keys)]
    rows = data.select(F.explode(F.array(*structs)).alias("_r")).filter(F.col("_r").isNotNull()).select("_r.*").collect()
    values: dict[int, list[float]] = {i: [] for i in range(len(keys))}
    for r in rows:
        values[r.iid].append(r.x)
    index = {key: i for i, key in enumerate(keys)}
    for c, k, lo, hi, below, _n in targets:
        result[c][k] = sorted(values[index[(c, lo, hi)]])[k - below]


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], counts: dict[str, int] | None = None) -> dict[str, list[float | None]]:
    """Quantiles interpolated linearly between order statistics at p(n - 1),
    the mean of the two middle values for the median; None for an empty column."""
    if counts is None:
        row = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
        counts = {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}
    ranks = {}
    for c in cols:
        n = counts[c]
        ranks[c] = sorted({r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}) if n > 0 else []
    stats = order_statistics(df, ranks)
    out = {}
    for c in cols:
        n = counts[c]
        if n == 0:
            out[c] = [None for _ in probs]
            continue
        vals = []
        for p in probs:
            h = p * (n - 1)
            lo, hi = math.floor(h), math.ceil(h)
            a, b = stats[c][lo], stats[c][hi]
            vals.append(a + (h - lo) * (b - a))
        out[c] = vals
    return out

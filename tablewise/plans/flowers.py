"""Flower jobs: scaling, pair densities, k-means with elbow and silhouette,
a nearest-mean rule, and support vector classifiers chosen by
cross-validation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.text import clean_label
from tablewise.operators import clustering as K
from tablewise.operators import svm as S
from tablewise.operators.features import column_stats, min_max_scaled, read_stats, standardized, stats_table
from tablewise.operators.metrics import accuracy_kappa, confusion_matrix
from tablewise.operators.sampling import fold_ids, split_stratified
from tablewise.session import job_dir, materialize
from tablewise.sources.tables import read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
PETALS = ["petal_length", "petal_width"]
# Order in which centroids are compared to number the clusters.
CLUSTER_ORDER = ["petal_length", "sepal_length", "sepal_width", "petal_width"]
COSTS = [0.1, 0.5, 1.0, 2.0, 4.0]
SIGMAS = [0.01, 0.1, 0.5, 1.0, 2.0, 4.0]


def flowers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flowers")


def _scaled(df: DataFrame, how: str, cols: list[str] = MEASURES) -> DataFrame:
    stats = column_stats(df, cols, with_median=False)
    fn = (lambda c: standardized(F.col(c), stats[c])) if how == "z" else (lambda c: min_max_scaled(F.col(c), stats[c]))
    return df.select("flower_id", *[fn(c).alias(c) for c in cols], "species")


def flower_standardized(spark: SparkSession, base: str) -> DataFrame:
    return _scaled(flowers(spark, base), "z")


def flower_min_max(spark: SparkSession, base: str) -> DataFrame:
    return _scaled(flowers(spark, base), "minmax")


def flower_pair_density(spark: SparkSession, base: str, width: float = 0.5) -> DataFrame:
    df = flowers(spark, base).withColumn("species", clean_label(F.col("species"))).filter(F.col("species").isNotNull())
    pairs = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1 :]]
    exploded = df.select(
        "species",
        F.explode(F.array(*[F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs])).alias("_p"),
    ).select("species", "_p.*")
    binned = exploded.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "x_col", "y_col", "species", F.floor(F.col("x") / F.lit(width)).cast("int").alias("bin_x"), F.floor(F.col("y") / F.lit(width)).cast("int").alias("bin_y")
    )
    return binned.groupBy("x_col", "y_col", "species", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("n"))


def complete_standardized(spark: SparkSession, base: str) -> DataFrame:
    return flower_standardized(spark, base).dropna(subset=MEASURES)


def _kmeans(spark, base, k=3, n_start=20, seed=42) -> K.KMeansResult:
    return K.kmeans(complete_standardized(spark, base), "flower_id", CLUSTER_ORDER, k, n_start, seed)


def flower_kmeans(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return _kmeans(spark, base, seed=seed).assignments


def _elbow_rows(df: DataFrame, seed: int, n_start: int = 20) -> list[tuple]:
    return K.elbow_curve(df, "flower_id", CLUSTER_ORDER, range(1, 9), n_start, seed)


def flower_elbow_curve(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    rows = _elbow_rows(complete_standardized(spark, base), seed)
    return spark.createDataFrame(rows, "k int, withinss double, totss double, pct_explained double")


def flower_scaling_sweep(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    complete = materialize(flowers(spark, base).dropna(subset=MEASURES))
    forms = {"raw": complete, "zscore": _scaled(complete, "z"), "minmax": _scaled(complete, "minmax")}
    rows = [(name,) + r for name, df in forms.items() for r in _elbow_rows(df, seed)]
    return spark.createDataFrame(rows, "scaling string, k int, withinss double, totss double, pct_explained double")


def _species_table(assign: DataFrame, labelled: DataFrame) -> DataFrame:
    j = assign.join(labelled.select("flower_id", clean_label(F.col("species")).alias("species")), "flower_id")
    counts = j.groupBy("species", "cluster").agg(F.count(F.lit(1)).alias("n"))
    totals = j.groupBy("species").agg(F.count(F.lit(1)).alias("_t"))
    return counts.join(totals, counts["species"].eqNullSafe(totals["species"])).select(
        counts["species"], "cluster", "n", (F.col("n") / F.col("_t")).alias("share")
    )


def flower_cluster_species_table(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return _species_table(flower_kmeans(spark, base, seed), flowers(spark, base))


def labelled_standardized(spark: SparkSession, base: str) -> DataFrame:
    df = complete_standardized(spark, base).withColumn("species", clean_label(F.col("species")))
    return df.filter(F.col("species").isNotNull())


def flower_species_separation(spark: SparkSession, base: str) -> DataFrame:
    return K.separation(labelled_standardized(spark, base), MEASURES, "species")


def flower_species_silhouette(spark: SparkSession, base: str) -> DataFrame:
    return K.silhouette(labelled_standardized(spark, base), "flower_id", MEASURES, "species")


def silhouette_summary(widths: DataFrame, group: str) -> DataFrame:
    per = widths.groupBy(F.col(group).cast("string").alias(group)).agg(F.count(F.lit(1)).alias("n"), F.avg("width").alias("mean_width"))
    overall = widths.agg(F.lit("all").alias(group), F.count(F.lit(1)).alias("n"), F.avg("width").alias("mean_width"))
    return per.unionByName(overall)


def flower_silhouette_summary(spark: SparkSession, base: str) -> DataFrame:
    return silhouette_summary(flower_species_silhouette(spark, base), "species")


def nearest_mean_rule(df: DataFrame, x: str, label: str) -> DataFrame:
    """Predict the class whose mean of x is nearest; ties go to the first class."""
    means = [(r[0], r[1]) for r in df.groupBy(label).agg(F.avg(x)).orderBy(label).collect()]
    entries = [F.struct(F.abs(F.col(x) - F.lit(float(m))).alias("d"), F.lit(c).alias("c")) for c, m in means]
    return df.withColumn("predicted", F.array_min(F.array(*entries))["c"]), [c for c, _ in means]


def _rule_confusion(spark: SparkSession, base: str) -> DataFrame:
    df = flowers(spark, base).withColumn("species", clean_label(F.col("species")))
    df = df.filter(F.col("petal_length").isNotNull() & F.col("species").isNotNull())
    pred, classes = nearest_mean_rule(df, "petal_length", "species")
    return confusion_matrix(pred, "predicted", "species", classes)


def flower_rule_confusion(spark: SparkSession, base: str) -> DataFrame:
    return _rule_confusion(spark, base)


def flower_rule_kappa(spark: SparkSession, base: str) -> DataFrame:
    return accuracy_kappa(_rule_confusion(spark, base))


def labelled_complete(spark: SparkSession, base: str) -> DataFrame:
    df = flowers(spark, base).dropna(subset=MEASURES).withColumn("species", clean_label(F.col("species")))
    return df.filter(F.col("species").isNotNull())


def flower_stratified_split(spark: SparkSession, base: str, seed: int = 42, p: float = 0.8) -> DataFrame:
    return split_stratified(labelled_complete(spark, base), "species", p, "flower_id", seed).select("flower_id", "species", "side")


class FlowerCV:
    """Train rows of the stratified split, scaled on train rows, with fold ids."""

    def __init__(self, spark: SparkSession, base: str, seed: int = 42, folds: int = 10):
        split = materialize(split_stratified(labelled_complete(spark, base), "species", 0.8, "flower_id", seed))
        train = split.filter(F.col("side") == "train")
        self.stats = column_stats(train, MEASURES, with_median=False)
        scale = lambda df: df.select("flower_id", "species", "side", *[standardized(F.col(c), self.stats[c]).alias(c) for c in MEASURES])
        self.split = split
        self.train = materialize(fold_ids(scale(train), "species", folds, "flower_id", seed))
        self.test = scale(split.filter(F.col("side") == "test"))
        self.classes = sorted(r[0] for r in train.select("species").distinct().collect())
        self.folds = folds


def _linear_rows(cv: FlowerCV) -> list[dict]:
    grid = [(c, S.FeatureMap()) for c in COSTS]
    res = S.cross_validate(cv.train, MEASURES, "species", cv.classes, grid, cv.folds)
    return [{"cost": c, "accuracy": a, "kappa": k} for c, (a, k) in zip(COSTS, res)]


def _rbf_rows(cv: FlowerCV) -> list[dict]:
    settings = [(c, s) for c in COSTS for s in SIGMAS]
    grid = [(c, S.FeatureMap(sigma=s)) for c, s in settings]
    res = S.cross_validate(cv.train, MEASURES, "species", cv.classes, grid, cv.folds)
    return [{"cost": c, "sigma": s, "accuracy": a, "kappa": k} for (c, s), (a, k) in zip(settings, res)]


def _with_chosen(rows: list[dict], order: list[str]) -> list[dict]:
    i = S.choose(rows, order)
    return [dict(r, chosen=(j == i)) for j, r in enumerate(rows)]


def flower_linear_svm_cv(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    rows = _with_chosen(_linear_rows(FlowerCV(spark, base, seed)), ["cost"])
    return spark.createDataFrame([(r["cost"], r["accuracy"], r["kappa"], r["chosen"]) for r in rows], "cost double, accuracy double, kappa double, chosen boolean")


def flower_rbf_svm_cv(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    rows = _with_chosen(_rbf_rows(FlowerCV(spark, base, seed)), ["cost", "sigma"])
    return spark.createDataFrame(
        [(r["cost"], r["sigma"], r["accuracy"], r["kappa"], r["chosen"]) for r in rows], "cost double, sigma double, accuracy double, kappa double, chosen boolean"
    )


def _chosen_svm(cv: FlowerCV) -> tuple[str, S.FeatureMap, float]:
    """The setting with the best cross-validated kappa: the chosen radial one
    when it beats the chosen linear one, else the linear one."""
    lin = [r for r in _with_chosen(_linear_rows(cv), ["cost"]) if r["chosen"]][0]
    rbf = [r for r in _with_chosen(_rbf_rows(cv), ["cost", "sigma"]) if r["chosen"]][0]
    if (rbf["kappa"] if rbf["kappa"] is not None else -2.0) > (lin["kappa"] if lin["kappa"] is not None else -2.0):
        return f"rbf(cost={rbf['cost']}, sigma={rbf['sigma']})", S.FeatureMap(sigma=rbf["sigma"]), rbf["cost"]
    return f"linear(cost={lin['cost']})", S.FeatureMap(), lin["cost"]


def flower_svm_test_predictions(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Per test flower, the species predicted by the chosen support vector
    model (refitted on all train rows) beside its true species, the rows
    behind the test confusion table."""
    cv = FlowerCV(spark, base, seed)
    kind, fmap, cost = _chosen_svm(cv)
    models, weights = S.fit_final(cv.train, MEASURES, "species", cv.classes, cost, fmap)
    pred = S.predict_rows(cv.test, "flower_id", MEASURES, cv.classes, models, weights, fmap)
    return cv.test.select("flower_id", "species").join(pred, "flower_id").select(
        "flower_id", F.lit(kind).alias("model"), "species", "predicted", (F.col("species") == F.col("predicted")).alias("correct")
    )


def flower_svm_evaluation(spark: SparkSession, base: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Split, choose the model by cross-validated kappa (linear on ties),
    refit it on all train rows, and tabulate its predictions on test."""
    out = out or job_dir(spark, "flower_svm")
    cv = FlowerCV(spark, base, seed)
    cv.split.select("flower_id", "species", "side").write.mode("overwrite").parquet(f"{out}/split")
    kind, fmap, cost = _chosen_svm(cv)
    models, weights = S.fit_final(cv.train, MEASURES, "species", cv.classes, cost, fmap)
    rows = [(m.a, m.b, m.cost, fmap.sigma, fmap.n_features, fmap.seed, weights[m.model_id].tolist()) for m in models]
    schema = "class_a string, class_b string, cost double, sigma double, n_features int, seed int, weights array<double>"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{out}/model")
    stats_table(cv.stats, spark).write.mode("overwrite").parquet(f"{out}/scaling")
    conf = materialize(S.confusion_of(cv.test, MEASURES, "species", cv.classes, models, weights, fmap))
    kappa = accuracy_kappa(conf).first().kappa
    table = conf.select(F.lit(kind).alias("model"), "predicted", "actual", "n", F.lit(kappa).cast("double").alias("kappa"))
    table.write.mode("overwrite").parquet(f"{out}/confusion")
    return spark.read.parquet(f"{out}/confusion")


def classify_flowers(spark: SparkSession, out: str, raw: DataFrame) -> DataFrame:
    """flower_id and predicted species of fully measured flowers, by the model that flower_svm_evaluation wrote under ``out``."""
    stats = read_stats(spark.read.parquet(f"{out}/scaling"))
    rows = spark.read.parquet(f"{out}/model").collect()
    models = [S.SvmModel(i, 0, r["cost"], -1, r["class_a"], r["class_b"]) for i, r in enumerate(rows)]
    weights = {i: np.array(r["weights"]) for i, r in enumerate(rows)}
    fmap = S.FeatureMap(rows[0]["sigma"], rows[0]["n_features"], rows[0]["seed"])
    scaled = raw.dropna(subset=MEASURES).select("flower_id", *[standardized(F.col(c), stats[c]).alias(c) for c in MEASURES])
    return S.predict_rows(scaled, "flower_id", MEASURES, sorted({m.a for m in models} | {m.b for m in models}), models, weights, fmap)


def flower_cluster_analysis(spark: SparkSession, base: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Scale, sweep k, fit three clusters, score silhouettes and tabulate
    species per cluster; every table is written. Returns, per cluster, its
    size, mean silhouette width and the share of its commonest species."""
    out = out or job_dir(spark, "flower_clusters")
    data = materialize(complete_standardized(spark, base))
    data.write.mode("overwrite").parquet(f"{out}/standardized")
    spark.createDataFrame(_elbow_rows(data, seed), "k int, withinss double, totss double, pct_explained double").write.mode("overwrite").parquet(f"{out}/elbow")
    fit = K.kmeans(data, "flower_id", CLUSTER_ORDER, 3, 20, seed)
    assign = materialize(fit.assignments)
    assign.write.mode("overwrite").parquet(f"{out}/clusters")
    widths = K.silhouette(data.join(assign, "flower_id"), "flower_id", MEASURES, "cluster")
    widths.write.mode("overwrite").parquet(f"{out}/silhouette")
    table = _species_table(assign, data)
    table.write.mode("overwrite").parquet(f"{out}/species_table")
    top = table.groupBy("cluster").agg(F.max("n").alias("_top"), F.sum("n").alias("_n"))
    sil = spark.read.parquet(f"{out}/silhouette").groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.avg("width").alias("mean_width"))
    return sil.join(top, "cluster").select("cluster", "n", "mean_width", (F.col("_top") / F.col("_n")).alias("top_species_share"))


def flower_petal_clusters(spark: SparkSession, base: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Three clusters of flowers by their petals alone, with the silhouette width of every flower.

    Writes under ``out`` the share of variance explained for 1 to 8 clusters
    (``elbow``) and the clusters against the known species (``species_table``).
    """
    out = out or job_dir(spark, "flower_petal_clusters")
    data = materialize(_scaled(flowers(spark, base).dropna(subset=PETALS), "z", PETALS))
    curve = K.elbow_curve(data, "flower_id", PETALS, range(1, 9), 20, seed)
    spark.createDataFrame(curve, "k int, withinss double, totss double, pct_explained double").write.mode("overwrite").parquet(f"{out}/elbow")
    assign = materialize(K.kmeans(data, "flower_id", PETALS, 3, 20, seed).assignments)
    _species_table(assign, data).write.mode("overwrite").parquet(f"{out}/species_table")
    widths = K.silhouette(data.join(assign, "flower_id"), "flower_id", PETALS, "cluster")
    return widths.select("flower_id", F.col("cluster").cast("int"), F.col("nearest").cast("int"), "width")


# ---- the same results in DuckDB SQL over a view named flowers -------------

_Z = ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN coalesce(stddev_samp({c}) OVER (), 0) = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS {c}"
    for c in MEASURES
)
_MM = ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    for c in MEASURES
)

FLOWER_STANDARDIZED_SQL = f"SELECT flower_id, {_Z}, species FROM flowers"

FLOWER_MIN_MAX_SQL = f"SELECT flower_id, {_MM}, species FROM flowers"

FLOWER_PAIR_DENSITY_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS x_col, '{b}' AS y_col, lower(trim(species, ' \t\n\r\f\v')) AS species, CAST(floor({a} / 0.5) AS INTEGER) AS bin_x,
       CAST(floor({b} / 0.5) AS INTEGER) AS bin_y, CAST(count(*) AS BIGINT) AS n
       FROM flowers WHERE species IS NOT NULL AND {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL"""
    for i, a in enumerate(MEASURES)
    for b in MEASURES[i + 1 :]
)

_LABELLED_Z = f"""
WITH z AS ({FLOWER_STANDARDIZED_SQL}),
lab AS (SELECT flower_id, lower(trim(species, ' \t\n\r\f\v')) AS species, {", ".join(MEASURES)} FROM z
        WHERE species IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in MEASURES)})
"""

FLOWER_SPECIES_SEPARATION_SQL = (
    _LABELLED_Z
    + f""", mu AS (SELECT {", ".join(f"avg({c}) AS m_{c}" for c in MEASURES)} FROM lab),
g AS (SELECT species, {", ".join(f"avg({c}) AS g_{c}" for c in MEASURES)} FROM lab GROUP BY species),
t AS (SELECT CAST(count(*) AS BIGINT) AS n,
        sum({" + ".join(f"({c} - m_{c}) ** 2" for c in MEASURES)}) AS totss,
        sum({" + ".join(f"({c} - g_{c}) ** 2" for c in MEASURES)}) AS withinss
      FROM lab, mu, g WHERE g.species = lab.species)
SELECT n, CAST((SELECT count(*) FROM g) AS INTEGER) AS n_groups, totss, withinss, totss - withinss AS betweenss,
       CASE WHEN totss > 0 THEN (totss - withinss) / totss END AS ratio FROM t
"""
)

FLOWER_SPECIES_SILHOUETTE_SQL = (
    _LABELLED_Z
    + f""", d AS (
  SELECT p.flower_id, p.species, q.species AS other, sum(sqrt({" + ".join(f"(p.{c} - q.{c}) ** 2" for c in MEASURES)})) AS s,
         count(*) - CASE WHEN p.species = q.species THEN 1 ELSE 0 END AS cnt
  FROM lab p JOIN lab q ON true GROUP BY p.flower_id, p.species, q.species
), own AS (SELECT flower_id, species, CASE WHEN cnt > 0 THEN s / cnt ELSE 0.0 END AS a, cnt FROM d WHERE other = species),
near AS (SELECT flower_id, arg_min(other, (s / cnt, other)) AS nearest, min(s / cnt) AS b FROM d WHERE other <> species GROUP BY flower_id)
SELECT o.flower_id, o.species, n.nearest, o.a, n.b,
       CASE WHEN n.b IS NULL THEN NULL WHEN o.cnt = 0 THEN 0.0 WHEN greatest(o.a, n.b) = 0 THEN 0.0 ELSE (n.b - o.a) / greatest(o.a, n.b) END AS width
FROM own o LEFT JOIN near n USING (flower_id)
"""
)

_RULE_CTE = """
WITH lab AS (SELECT lower(trim(species, ' \t\n\r\f\v')) AS species, petal_length FROM flowers WHERE petal_length IS NOT NULL AND species IS NOT NULL),
m AS (SELECT species, avg(petal_length) AS mu FROM lab GROUP BY species),
p AS (SELECT l.species AS actual, arg_min(m.species, (abs(l.petal_length - m.mu), m.species)) AS predicted
      FROM (SELECT row_number() OVER () AS rid, * FROM lab) l JOIN m ON true GROUP BY l.rid, l.species),
grid AS (SELECT a.species AS predicted, b.species AS actual FROM m a JOIN m b ON true),
conf AS (SELECT g.predicted, g.actual, CAST(count(p.actual) AS BIGINT) AS n FROM grid g LEFT JOIN p ON p.predicted = g.predicted AND p.actual = g.actual GROUP BY ALL)
"""

FLOWER_RULE_CONFUSION_SQL = _RULE_CTE + "SELECT predicted, actual, n FROM conf"

FLOWER_RULE_KAPPA_SQL = (
    _RULE_CTE
    + """, tot AS (SELECT sum(n) AS t, sum(CASE WHEN predicted = actual THEN n ELSE 0 END) AS d FROM conf),
pm AS (SELECT predicted AS c, sum(n) AS np FROM conf GROUP BY 1), am AS (SELECT actual AS c, sum(n) AS na FROM conf GROUP BY 1),
pe AS (SELECT sum(np * na) AS pa FROM pm JOIN am USING (c))
SELECT CAST(t AS BIGINT) AS n, d / t AS accuracy, pa / (t * t) AS expected,
       CASE WHEN pa / (t * t) <> 1 THEN (d / t - pa / (t * t)) / (1 - pa / (t * t)) END AS kappa FROM tot, pe
"""
)

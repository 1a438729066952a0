"""Loan jobs: profiling, cleaning, scaling and encoding, splitting, and the
comparison of five classifier families by AUC."""

from __future__ import annotations


from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators import classifiers as C
from tablewise.operators.cleaning import drop_rare_levels, missing_rows, rare_levels, target_rate
from tablewise.operators.features import column_stats, dummy_columns, dummy_levels, long_form, read_stats, standardized, stats_table
from tablewise.operators.metrics import roc_auc
from tablewise.operators.relational import stack_tables
from tablewise.operators.sampling import split_by_ratio
from tablewise.operators.stats import correlation_matrix, level_counts, null_profile, summarize_table
from tablewise.operators.windows import positions
from tablewise.session import job_dir, materialize, saved
from tablewise.sources.tables import read_table

CATEGORICAL = ["term", "home_ownership", "purpose", "addr_state", "verification_status"]
NUMERIC = ["loan_amnt", "int_rate", "emp_length", "annual_inc", "dti", "delinq_2yrs", "revol_util", "total_acc", "bad_loan", "longest_credit_length"]
PREDICTORS = ["loan_amnt", "is_emp_missing", "annual_inc", "dti", "delinq_2yrs", "revol_util", "total_acc", "longest_credit_length"]
CORRELATED = ["loan_amnt", "int_rate", "annual_inc", "dti", "delinq_2yrs", "revol_util", "total_acc", "bad_loan", "longest_credit_length", "is_emp_missing"]
CLEAN_COLUMNS = [
    "loan_id", "loan_amnt", "term", "is_emp_missing", "home_ownership", "annual_inc", "purpose", "addr_state",
    "dti", "delinq_2yrs", "revol_util", "total_acc", "bad_loan", "longest_credit_length", "verification_status",
]
LABEL = "bad_loan"
SPLIT = ([0.7, 0.15, 0.15], ["train", "valid", "test"])


def loans(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loans")


def loan_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return null_profile(loans(spark, base))


def loan_summary(spark: SparkSession, base: str) -> DataFrame:
    return summarize_table(loans(spark, base), NUMERIC, exact=True)


def loan_summary_approx(spark: SparkSession, base: str) -> DataFrame:
    return summarize_table(loans(spark, base), NUMERIC, exact=False)


def loan_level_counts(spark: SparkSession, base: str) -> DataFrame:
    return level_counts(loans(spark, base), CATEGORICAL)


def loan_bad_rate_by_emp_length(spark: SparkSession, base: str) -> DataFrame:
    return target_rate(loans(spark, base), LABEL, by="emp_length")


def loan_bad_rate(spark: SparkSession, base: str) -> DataFrame:
    return target_rate(loans(spark, base), LABEL)


def loan_missing_credit_rows(spark: SparkSession, base: str) -> DataFrame:
    return missing_rows(loans(spark, base), "delinq_2yrs", ["loan_id", "delinq_2yrs", "total_acc", "longest_credit_length"])


def loan_rare_levels(spark: SparkSession, base: str) -> DataFrame:
    return rare_levels(loans(spark, base), CATEGORICAL)


def kept_loans(raw: DataFrame) -> DataFrame:
    """Rows with delinquency data and no rare level, with is_emp_missing added."""
    rare = rare_levels(raw, CATEGORICAL)
    kept = drop_rare_levels(raw.filter(F.col("delinq_2yrs").isNotNull()), CATEGORICAL, rare)
    return kept.withColumn("is_emp_missing", F.col("emp_length").isNull().cast("int"))


def clean_loans(raw: DataFrame) -> DataFrame:
    return kept_loans(raw).select(*CLEAN_COLUMNS)


def cleaned(spark: SparkSession, base: str) -> DataFrame:
    return clean_loans(loans(spark, base))


def loan_cleaning(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the cleaned table and the number of rows dropped per reason under ``out``; returns the written table.

    A row without delinquency data counts for that reason only, whatever its levels.
    """
    out = out or job_dir(spark, "loan_cleaning")
    raw = loans(spark, base)
    clean_loans(raw).write.mode("overwrite").parquet(f"{out}/loans")
    written = spark.read.parquet(f"{out}/loans")
    n, known = raw.agg(F.count(F.lit(1)), F.count("delinq_2yrs")).first()
    reasons = [("no delinquency data", n - known), ("rare level", known - written.count())]
    spark.createDataFrame(reasons, "reason string, n_dropped bigint").write.mode("overwrite").json(f"{out}/dropped")
    return written.select(*CLEAN_COLUMNS)


def loan_correlation(spark: SparkSession, base: str) -> DataFrame:
    return correlation_matrix(kept_loans(loans(spark, base)), CORRELATED)


def loan_scaler_fit(spark: SparkSession, base: str) -> DataFrame:
    return stats_table(column_stats(cleaned(spark, base), PREDICTORS), spark)


def loan_scaled_values(spark: SparkSession, base: str) -> DataFrame:
    clean = cleaned(spark, base)
    stats = column_stats(clean, PREDICTORS)
    raw = {c: F.col(c) for c in PREDICTORS}
    value = {c: F.coalesce(standardized(F.col(c), stats[c], impute=True), F.lit(0.0)) for c in PREDICTORS}
    return long_form(clean, "loan_id", PREDICTORS, raw, value)


def loan_dummy_levels(spark: SparkSession, base: str) -> DataFrame:
    return dummy_levels(cleaned(spark, base), CATEGORICAL, {"addr_state": "loan_id"})


def loan_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return split_by_ratio(cleaned(spark, base), SPLIT[0], SPLIT[1], "loan_id", seed).select("loan_id", "side")


def loan_int_rate_auc(spark: SparkSession, base: str) -> DataFrame:
    raw = loans(spark, base)
    terms = [r[0] for r in raw.select("term").distinct().collect() if r[0] is not None]
    rows = []
    for name, part in [("all", raw)] + [(t, raw.filter(F.col("term") == t)) for t in sorted(terms)]:
        p, n, auc = roc_auc(part, "int_rate", LABEL)
        rows.append((name, p, n, auc))
    return spark.createDataFrame(rows, "term string, n_pos bigint, n_neg bigint, auc double")


# ---- the modelling table -------------------------------------------------


def design_rows(clean: DataFrame, keep: list[str], stats: dict, levels: list[tuple[str, str, str]]) -> DataFrame:
    """The kept columns, imputed and standardized predictors and level dummies, and all of these as a features vector."""
    scaled = {c: F.coalesce(standardized(F.col(c), stats[c], impute=True), F.lit(0.0)) for c in PREDICTORS}
    columns = scaled | {name: F.coalesce(v, F.lit(0.0)) for name, v in dummy_columns(levels).items()}
    design = clean.select(*keep, *[v.alias(name) for name, v in columns.items()])
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(design)


class LoanDesign:
    """Cleaned loans as design rows, split into train, valid and test.

    With ``out``, the cleaned loans, the split, and the scaling and levels that
    ``score_loans`` needs are written there.
    """

    def __init__(self, spark: SparkSession, base: str, seed: int = 42, out: str | None = None):
        clean = cleaned(spark, base)
        if out:
            clean.write.mode("overwrite").parquet(f"{out}/cleaned")
            clean = spark.read.parquet(f"{out}/cleaned")
        self.stats = column_stats(clean, PREDICTORS)
        levels = dummy_levels(clean, CATEGORICAL, {"addr_state": "loan_id"}).filter(F.col("dummy_name").isNotNull())
        self.levels = [(r.column_name, r.level, r.dummy_name) for r in levels.orderBy("column_name", "position").collect()]
        self.features = PREDICTORS + [name for _, _, name in self.levels]
        split = split_by_ratio(clean.withColumn(LABEL, F.col(LABEL).cast("double")), SPLIT[0], SPLIT[1], "loan_id", seed)
        if out:
            split.select("loan_id", "side").write.mode("overwrite").parquet(f"{out}/split")
            stats_table(self.stats, spark).write.mode("overwrite").parquet(f"{out}/scaling")
            rows = [(i, *level) for i, level in enumerate(self.levels)]
            spark.createDataFrame(rows, "position int, column_name string, level string, dummy_name string").write.mode("overwrite").parquet(f"{out}/levels")
        self.table = materialize(design_rows(split, ["loan_id", LABEL, "side"], self.stats, self.levels))
        self.train = self.table.filter(F.col("side") == "train")
        self.valid = self.table.filter(F.col("side") == "valid")
        self.test = self.table.filter(F.col("side") == "test")
        sd = self.train.agg(*[F.stddev_samp(c).alias(c) for c in self.features]).first()
        self.feature_sd = {c: (sd[c] or 0.0) for c in self.features}


def _ranked(spark: SparkSession, trained: list[C.Trained], cols: list[str], schema: str) -> DataFrame:
    rk = C.ranks([t.valid_auc for t in trained])
    rows = [tuple(t.setting[c] for c in cols) + (t.valid_auc, r) for t, r in zip(trained, rk)]
    return spark.createDataFrame(rows, schema)


def loan_neural_net_grid(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    d = LoanDesign(spark, base, seed)
    trained = C.neural_net_grid(d.train, d.valid, len(d.features), LABEL, seed=seed)
    return _ranked(spark, trained, ["loss", "rate", "hidden"], "loss string, rate double, hidden string, valid_auc double, rank int")


def loan_naive_bayes_grid(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    d = LoanDesign(spark, base, seed)
    trained = C.naive_bayes_grid(d.train, d.valid, LABEL)
    return _ranked(spark, trained, ["laplace"], "laplace double, valid_auc double, rank int")


def loan_random_forest_grid(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    d = LoanDesign(spark, base, seed)
    trained = C.random_forest_grid(d.train, d.valid, LABEL, seed=seed)
    return _ranked(spark, trained, ["trees", "bins", "distribution"], "trees int, bins int, distribution string, valid_auc double, rank int")


def loan_gbm_grid(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    d = LoanDesign(spark, base, seed)
    trained = C.gbm_grid(d.train, d.valid, LABEL, seed=seed)
    cols = ["max_depth", "trees", "learn_rate", "sample_rate", "col_sample_rate"]
    return _ranked(spark, trained, cols, "max_depth int, trees int, learn_rate double, sample_rate double, col_sample_rate double, valid_auc double, rank int")


def _chosen_step(trained: list[C.Trained]) -> int:
    best = max(t.valid_auc if t.valid_auc is not None else -1.0 for t in trained)
    return min(t.setting["step"] for t in trained if (t.valid_auc if t.valid_auc is not None else -1.0) == best)


def loan_logistic_path(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    d = LoanDesign(spark, base, seed)
    trained = C.logistic_path(d.train, d.valid, d.features, LABEL)
    chosen = _chosen_step(trained)
    rows = [(t.setting["step"], t.setting["lambda"], t.extra["n_nonzero"], t.valid_auc, t.setting["step"] == chosen) for t in trained]
    return spark.createDataFrame(rows, "step int, lambda double, n_nonzero int, valid_auc double, chosen boolean")


def _best(trained: list[C.Trained]) -> C.Trained:
    rk = C.ranks([t.valid_auc for t in trained])
    return [t for t, r in zip(trained, rk) if r == 1][0]


def train_families(d: LoanDesign, seed: int = 42) -> dict[str, C.Trained]:
    """The setting ranked first on validation AUC in each family."""
    logistic = C.logistic_path(d.train, d.valid, d.features, LABEL)
    chosen = _chosen_step(logistic)
    return {
        "neural_net": _best(C.neural_net_grid(d.train, d.valid, len(d.features), LABEL, seed=seed)),
        "naive_bayes": _best(C.naive_bayes_grid(d.train, d.valid, LABEL)),
        "random_forest": _best(C.random_forest_grid(d.train, d.valid, LABEL, seed=seed)),
        "gbm": _best(C.gbm_grid(d.train, d.valid, LABEL, seed=seed)),
        "logistic": [t for t in logistic if t.setting["step"] == chosen][0],
    }


def variable_importance_table(spark: SparkSession, d: LoanDesign, models: dict[str, C.Trained], top: int = 15) -> DataFrame:
    rows = []
    for family, t in models.items():
        imp = sorted(C.importances(t, d.features, d.feature_sd), key=lambda kv: (-kv[1], kv[0]))
        ranked = zip(C.ranks([value for _, value in imp]), imp)  # equal ones share a rank
        rows += [(family, name, value, rank) for rank, (name, value) in ranked if rank <= top]
    return spark.createDataFrame(rows, "family string, variable string, importance double, rank int")


def loan_variable_importance(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    d = LoanDesign(spark, base, seed)
    return variable_importance_table(spark, d, train_families(d, seed))


def loan_test_predictions(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Per test loan and model family, the bad-loan probability given by the
    family's chosen model beside the true label, so the test comparison can be
    audited row by row. The scored test sets are stacked, not joined, so no
    shuffle is spent on putting the families side by side."""
    d = LoanDesign(spark, base, seed)
    models = train_families(d, seed)
    parts = [
        t.score(d.test).select("loan_id", F.lit(family).alias("family"), F.col(LABEL).cast("int").alias(LABEL), F.col("p_bad").cast("double").alias("p_bad"))
        for family, t in models.items()
    ]
    return stack_tables(parts)


def loan_model_comparison(spark: SparkSession, base: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """End-to-end: clean, scale, encode, split, train five families, compare on test."""
    out = out or job_dir(spark, "loan_model_comparison")
    d = LoanDesign(spark, base, seed, out)
    models = train_families(d, seed)
    bad_rate = d.test.agg(F.avg(LABEL)).first()[0]
    rows = []
    for family, t in models.items():
        _, _, test_auc = roc_auc(t.score(d.test), "p_bad", LABEL)
        C.save_model(t.model, f"{out}/models/{family}")
        rows.append((family, t.setting_text(), t.valid_auc, test_auc, bad_rate))
    rk = C.ranks([r[3] for r in rows])
    board = spark.createDataFrame([r + (k,) for r, k in zip(rows, rk)], "family string, setting string, valid_auc double, test_auc double, test_bad_rate double, rank int")
    board.write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard")


def loan_risk_bands(spark: SparkSession, base: str, seed: int = 42, bands: int = 10) -> DataFrame:
    """Test loans in equally large bands by falling risk, with their bad rate and the share of all bad loans caught so far.

    The risk is that of the model with the best AUC on the validation loans.
    """
    d = LoanDesign(spark, base, seed)
    scored = saved(_best(list(train_families(d, seed).values())).score(d.test).select("loan_id", LABEL, F.col("p_bad").cast("double").alias("p_bad")), "scored_loans")
    n = scored.count()
    ranked = positions(scored.withColumn("less", -F.col("p_bad")), ["less", "loan_id"], out="nth")
    # At most as many rows as bands from here on.
    per_band = ranked.groupBy(F.floor((F.col("nth") - 1) * bands / F.lit(max(n, 1)) + 1).cast("int").alias("band")).agg(
        F.count("*").alias("n"), F.sum(LABEL).cast("bigint").alias("n_bad"), F.avg("p_bad").alias("mean_probability")
    )
    so_far, all_bands = Window.orderBy("band"), Window.partitionBy()
    caught = F.try_divide(F.sum("n_bad").over(so_far), F.sum("n_bad").over(all_bands))
    return per_band.select("band", "n", "n_bad", (F.col("n_bad") / F.col("n")).alias("bad_rate"), "mean_probability", caught.alias("caught"))


def score_loans(spark: SparkSession, out: str, family: str, raw: DataFrame) -> DataFrame:
    """loan_id and p_bad of loans, by a model that loan_model_comparison wrote under ``out``.

    Missing values take the medians, and levels unknown to the model count as
    the first level.
    """
    stats = read_stats(spark.read.parquet(f"{out}/scaling"))
    levels = [tuple(r)[1:] for r in sorted(spark.read.parquet(f"{out}/levels").collect())]
    rows = design_rows(raw.withColumn("is_emp_missing", F.col("emp_length").isNull().cast("int")), ["loan_id"], stats, levels)
    return C.load_model(family, f"{out}/models/{family}").score(rows).select("loan_id", "p_bad")


# ---- the same results in DuckDB SQL over a view named loans ---------------

ALL_LOAN_COLUMNS = [
    "loan_id", "loan_amnt", "term", "int_rate", "emp_length", "home_ownership", "annual_inc", "purpose", "addr_state",
    "dti", "delinq_2yrs", "revol_util", "total_acc", "bad_loan", "longest_credit_length", "verification_status",
]

LOAN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS n_missing, (count(*) - count({c})) / count(*) AS share FROM loans"
    for c in ALL_LOAN_COLUMNS
)

LOAN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, CAST(count(*) - count({c}) AS BIGINT) AS n_missing,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM loans"""
    for c in NUMERIC
)

LOAN_LEVEL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, CAST(count(*) AS BIGINT) AS n, count(*) / (SELECT count(*) FROM loans) AS share FROM loans WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in CATEGORICAL
)

LOAN_BAD_RATE_BY_EMP_LENGTH_SQL = """
SELECT coalesce(CAST(emp_length AS VARCHAR), 'NA') AS emp_length, CAST(count(*) AS BIGINT) AS n, sum(bad_loan) / count(*) AS bad_rate
FROM loans GROUP BY 1
"""

LOAN_BAD_RATE_SQL = "SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(bad_loan) AS BIGINT) AS n_bad, sum(bad_loan) / count(*) AS bad_rate FROM loans"

LOAN_MISSING_CREDIT_ROWS_SQL = "SELECT loan_id, delinq_2yrs, total_acc, longest_credit_length FROM loans WHERE delinq_2yrs IS NULL"

LOAN_RARE_LEVELS_SQL = "SELECT column_name, level, n FROM (" + LOAN_LEVEL_COUNTS_SQL + ") WHERE n < 0.0001 * (SELECT count(*) FROM loans)"

LOAN_KEPT_CTE = (
    "WITH rare AS (" + LOAN_RARE_LEVELS_SQL + """),
kept AS (
  SELECT *, CAST(emp_length IS NULL AS INTEGER) AS is_emp_missing FROM loans l
  WHERE delinq_2yrs IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM rare r WHERE (r.column_name = 'term' AND r.level = l.term)
      OR (r.column_name = 'home_ownership' AND r.level = l.home_ownership)
      OR (r.column_name = 'purpose' AND r.level = l.purpose)
      OR (r.column_name = 'addr_state' AND r.level = l.addr_state)
      OR (r.column_name = 'verification_status' AND r.level = l.verification_status))
)
"""
)

LOAN_CLEANING_SQL = LOAN_KEPT_CTE + "SELECT " + ", ".join(CLEAN_COLUMNS) + " FROM kept"

LOAN_CORRELATION_SQL = (
    LOAN_KEPT_CTE
    + ", complete AS (SELECT * FROM kept WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CORRELATED)
    + ")\n"
    + " UNION ALL ".join(
        f"SELECT '{a}' AS var1, '{b}' AS var2, "
        + (f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 THEN 1.0 END" if a == b else f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b})) END")
        + " AS correlation FROM complete"
        for a in CORRELATED
        for b in CORRELATED
    )
)

LOAN_SCALER_FIT_SQL = (
    LOAN_KEPT_CTE
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n_observed, quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, stddev_samp({c}) AS sd FROM kept"
        for c in PREDICTORS
    )
)

LOAN_SCALED_VALUES_SQL = (
    LOAN_KEPT_CTE
    + ", fit AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, stddev_samp({c}) AS sd FROM kept" for c in PREDICTORS
    )
    + "), vals AS ("
    + " UNION ALL ".join(f"SELECT loan_id, '{c}' AS column_name, CAST({c} AS DOUBLE) AS raw FROM kept" for c in PREDICTORS)
    + """)
SELECT v.loan_id, v.column_name, v.raw,
       CASE WHEN f.sd IS NULL OR f.sd = 0 THEN 0.0 ELSE (coalesce(v.raw, f.median) - f.mean) / f.sd END AS value
FROM vals v JOIN fit f USING (column_name)
"""
)

LOAN_DUMMY_LEVELS_SQL = (
    LOAN_KEPT_CTE
    + ", lv AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS level, CAST(count(*) AS BIGINT) AS n, "
        + ("min(loan_id)" if c == "addr_state" else "CAST(NULL AS BIGINT)")
        + f" AS first_id FROM kept WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in CATEGORICAL
    )
    + """), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_id NULLS FIRST, level) AS INTEGER) AS position FROM lv
)
SELECT column_name, level, n, position, CASE WHEN position > 1 THEN column_name || level END AS dummy_name FROM ranked
"""
)

LOAN_INT_RATE_AUC_SQL = """
WITH g AS (
  SELECT 'all' AS term, int_rate AS s, bad_loan AS y FROM loans
  UNION ALL SELECT term, int_rate, bad_loan FROM loans WHERE term IS NOT NULL
), r AS (
  SELECT term, y, rank() OVER (PARTITION BY term ORDER BY s) + (count(*) OVER (PARTITION BY term, s) - 1) / 2.0 AS avg_rank FROM g
), t AS (
  SELECT term, CAST(sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_pos, CAST(sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_neg,
         sum(CASE WHEN y = 1 THEN avg_rank ELSE 0 END) AS rank_sum FROM r GROUP BY term
)
SELECT term, n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc FROM t
"""

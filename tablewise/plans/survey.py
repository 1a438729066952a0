"""Survey jobs: dates, yes/no recoding, sparse-column drop, prevalence by
state, the design matrix with PCA feature selection, k-means segments and
their profiles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.distributions import chi_square_tail
from tablewise.functions.numeric import round_half_even
from tablewise.operators import clustering as K
from tablewise.operators.columns import renamed_by, skip_unknown, without_matching
from tablewise.operators.features import column_ranges, dummy_columns, dummy_levels, min_max_scaled
from tablewise.operators.recoding import date_from_parts, int_columns, recode_yes_no, yes_no_columns, yes_no_flag
from tablewise.operators.stats import null_profile
from tablewise.operators.text import top_n_with_ties
from tablewise.operators.windows import days_since_first, positions
from tablewise.session import job_dir, materialize, saved
from tablewise.sources.tables import read_table

CONDITIONS = ["CVDINFR4", "CVDCRHD4", "CVDSTRK3", "ASTHMA3", "CHCSCNCR", "CHCOCNCR", "CHCCOPD1", "HAVARTH3", "ADDEPEV2", "CHCKIDNY"]
CATEGORICAL = ["_STATE", "MARITAL", "_RACEGR3", "MSCODE"]
NOT_MODELLED = ["resp_id", "IYEAR", "IMONTH", "IDAY", "_RACEGR2", "EMPLOY1", "BPHIGH4", "TOLDHI2", "DIABETE3"]
PROFILE = ["_AGE80", "GENHLTH", "PHYSHLTH", "MENTHLTH", "_BMI5CAT", "_INCOMG", "_EDUCAG", "_SMOKER3", "CHECKUP1"] + CONDITIONS
# Columns without documentation, found by parts of their names.
UNDOCUMENTED = "_RACEGR2|EMPLOY1|BPHIGH4|TOLDHI2"
BEHAVIORS = ["EXERANY2", "AVEDRNK2", "DRNK3GE5", "_SMOKER3", "_BMI5CAT"]
MAX_SPARSE_SHARE = 0.25
N_COMPONENTS_WEIGHTED = 13
N_SELECTED = 20


def survey(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "survey")


def survey_interview_dates(spark: SparkSession, base: str) -> DataFrame:
    df = survey(spark, base).select("resp_id", date_from_parts(F.col("IYEAR"), F.col("IMONTH"), F.col("IDAY")).alias("interview_date"))
    df = df.withColumn("year", F.year("interview_date")).withColumn("month", F.month("interview_date"))
    return days_since_first(df, "interview_date")


def _code_columns(raw: DataFrame) -> list[str]:
    return int_columns(raw, ["resp_id"])


def survey_yes_no_columns(spark: SparkSession, base: str) -> DataFrame:
    raw = survey(spark, base)
    return yes_no_columns(raw, _code_columns(raw))


def _yes_no(raw: DataFrame) -> list[str]:
    cols = _code_columns(raw)
    return [r.column_name for r in yes_no_columns(raw, cols).collect() if r.is_yes_no]


def survey_yes_no_flags(spark: SparkSession, base: str) -> DataFrame:
    raw = survey(spark, base)
    cols = sorted(_yes_no(raw))
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("code"), yes_no_flag(F.col(c)).alias("flag")) for c in cols]
    return raw.select("resp_id", F.explode(F.array(*structs)).alias("_r")).select("resp_id", "_r.*")


@dataclass
class Recoded:
    table: DataFrame
    yes_no: list[str]
    sparse: DataFrame
    dropped: list[str]
    model_columns: list[str]


def recoded(raw: DataFrame) -> Recoded:
    """Yes/no recoding, the sparse-column profile and the model column list."""
    yn = _yes_no(raw)
    table = recode_yes_no(raw, yn)
    cols = [c for c in raw.columns if c != "resp_id"]
    profile = null_profile(table, cols).withColumn("dropped", F.col("share") > F.lit(MAX_SPARSE_SHARE))
    dropped = [r.column_name for r in profile.filter("dropped").collect()]
    model = [c for c in raw.columns if c not in NOT_MODELLED and c not in dropped]
    return Recoded(table, yn, profile, dropped, model)


def survey_sparse_columns(spark: SparkSession, base: str) -> DataFrame:
    return recoded(survey(spark, base)).sparse


def survey_state_prevalence(spark: SparkSession, base: str) -> DataFrame:
    raw = survey(spark, base)
    aggs = []
    for c in CONDITIONS:
        aggs += [F.count_if(F.col(c).isin(1, 2)).alias(f"_n_{c}"), F.count_if(F.col(c) == 1).alias(f"_y_{c}")]
    per_state = raw.groupBy(F.col("_STATE").alias("state")).agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("condition"), F.col(f"_n_{c}").cast("bigint").alias("n_answered"), F.try_divide(F.col(f"_y_{c}").cast("double"), F.col(f"_n_{c}").cast("double")).alias("prevalence"))
        for c in CONDITIONS
    ]
    return per_state.select("state", F.explode(F.array(*structs)).alias("_r")).select("_r.condition", F.col("state").cast("int").alias("state"), "_r.n_answered", "_r.prevalence")


def survey_top_states(spark: SparkSession, base: str, n: int = 15) -> DataFrame:
    prev = survey_state_prevalence(spark, base).filter(F.col("prevalence").isNotNull())
    return top_n_with_ties(prev, n, "prevalence", ["condition"]).select("condition", "state", "prevalence", F.col("rank").cast("int"))


def condition_answers(raw: DataFrame, by: list[str]) -> DataFrame:
    """condition, the columns of by, n and yes: yes or no answers to each condition in each group, and the yes among them."""
    counts = [count for c in CONDITIONS for count in (F.count_if(F.col(c).isin(1, 2)).alias(f"_n_{c}"), F.count_if(F.col(c) == 1).alias(f"_y_{c}"))]
    rows = [F.struct(F.lit(c).alias("condition"), F.col(f"_n_{c}").alias("n"), F.col(f"_y_{c}").alias("yes")) for c in CONDITIONS]
    return raw.groupBy(*by).agg(*counts).select(*by, F.explode(F.array(*rows)).alias("_r")).select("_r.condition", *by, "_r.n", "_r.yes")


def survey_state_condition_test(spark: SparkSession, base: str) -> DataFrame:
    """Pearson's chi-square test, for each condition, of equal prevalence in all states.

    One pass counts the answers of each state; only the tail probabilities of
    the ten sums are worked out outside Spark.
    """
    answers, same = condition_answers(survey(spark, base), ["_STATE"]), Window.partitionBy("condition")
    expected = answers.withColumn("share", F.try_divide(F.sum("yes").over(same), F.sum("n").over(same))).withColumn("expected", F.col("n") * F.col("share"))
    off = (F.col("yes") - F.col("expected")) * (F.col("yes") - F.col("expected"))
    cells = F.try_divide(off, F.col("expected")) + F.try_divide(off, F.col("n") - F.col("expected"))
    sums = expected.groupBy("condition").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("n_states"), F.max("share").alias("share"), F.sum(cells).alias("chi_square"))
    found, rows = {r["condition"]: r for r in sums.collect()}, []
    for c in CONDITIONS:
        n, n_states, share, chi_square = found[c][1:] if c in found else (0, 0, None, None)
        if n_states > 1 and 0 < share < 1:
            rows.append((c, n, n_states, chi_square, n_states - 1, round(chi_square_tail(chi_square, n_states - 1), 6)))
        else:
            rows.append((c, n, n_states, None, None, None))
    return spark.createDataFrame(rows, "condition string, n_answered bigint, n_states bigint, chi_square double, df int, p_value double")


def survey_behavior_condition_risk(spark: SparkSession, base: str) -> DataFrame:
    """How many of those with a behavior have a condition, beside the number that their age alone predicts.

    Answers are counted by behavior, level and age in one pass; all that
    follows works on these few rows.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(b).alias("behavior"), F.col(b).alias("level")) for b in BEHAVIORS])).alias("_b")
    rows = survey(spark, base).select("_AGE80", *CONDITIONS, levels).select("*", "_b.behavior", "_b.level").where("level is not null")
    answers = saved(condition_answers(rows, ["behavior", "level", "_AGE80"]).where("n > 0"), "behavior_answers")
    same_age = Window.partitionBy("behavior", "condition", "_AGE80")
    expected = answers.withColumn("expected", F.col("n") * F.sum("yes").over(same_age) / F.sum("n").over(same_age))
    sums = expected.groupBy("behavior", "level", "condition").agg(F.sum("n").alias("n_answered"), F.sum("yes").alias("n_yes"), F.sum("expected").alias("expected"))
    return sums.select("behavior", "level", "condition", "n_answered", "n_yes", (F.col("n_yes") / F.col("n_answered")).alias("prevalence"), "expected", F.try_divide("n_yes", "expected").alias("ratio"))


def survey_analysis_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The survey as one wide table for analysis, written under ``out``.

    It has interview dates instead of their parts and 1, 0 or null for yes/no
    answers, lacks the undocumented columns, and needs no quotes in SQL.
    """
    out = out or job_dir(spark, "survey_analysis_table")
    raw = survey(spark, base)
    flags = {c: yes_no_flag(F.col(c)).cast("int") for c in _yes_no(raw)}
    dated = days_since_first(raw.withColumn("_date", date_from_parts(F.col("IYEAR"), F.col("IMONTH"), F.col("IDAY"))), "_date", "days")
    dated = dated.withColumns(flags | {"year": F.year("_date"), "month": F.month("_date")}).drop("_date", "IYEAR", "IMONTH", "IDAY", "DIABETE3")
    table = renamed_by(without_matching(dated, UNDOCUMENTED), "^_", "")
    first = ["resp_id", "year", "month", "days"]
    table.select(*first, *[c for c in table.columns if c not in first]).write.mode("overwrite").parquet(f"{out}/survey")
    return spark.read.parquet(f"{out}/survey")


def complete_rows(rec: Recoded) -> DataFrame:
    return rec.table.dropna(how="any", subset=rec.model_columns)


def numbered_rows(rec: Recoded) -> DataFrame:
    """Complete rows by their position among all rows; only the keys are sorted."""
    complete = F.forall(F.array(*[F.col(c).isNotNull() for c in rec.model_columns]), lambda known: known)
    indexed = positions(rec.table.select("resp_id", complete.alias("_complete")), ["resp_id"], out="row_index")
    return indexed.where("_complete").select("resp_id", "row_index")


def survey_model_rows(spark: SparkSession, base: str) -> DataFrame:
    return numbered_rows(recoded(survey(spark, base)))


class SurveyDesign:
    """Model rows as a min-max scaled numeric design matrix."""

    def __init__(self, spark: SparkSession, base: str):
        self.rec = recoded(survey(spark, base))
        self.rows = materialize(complete_rows(self.rec))
        cats = [c for c in CATEGORICAL if c in self.rec.model_columns]
        self.levels = materialize(dummy_levels(self.rows, cats))
        triples = [(r.column_name, r.level, r.dummy_name) for r in self.levels.filter(F.col("dummy_name").isNotNull()).orderBy("column_name", "position").collect()]
        numeric = [c for c in self.rec.model_columns if c not in cats]
        exprs = {c: (F.col(c).cast("int").cast("double") if c in self.rec.yes_no else F.col(c).cast("double")) for c in numeric}
        exprs.update(dummy_columns(triples))
        self.columns = numeric + [t[2] for t in triples]
        design = self.rows.select("resp_id", *[exprs[c].alias(c) for c in self.columns])
        # Dummies range from 0 to 1 already, as each level has rows and so has the reference.
        ranges = column_ranges(design, numeric)
        scaled = {c: min_max_scaled(F.col(c), ranges[c]) for c in numeric}
        self.scaled = materialize(design.select("resp_id", *[scaled.get(c, F.col(c).cast("double")).alias(c) for c in self.columns]))

    def pca(self):
        vec = VectorAssembler(inputCols=self.columns, outputCol="_x").transform(self.scaled)
        p = len(self.columns)
        model = PCA(k=p, inputCol="_x", outputCol="_pc").fit(vec)
        shares = np.asarray(model.explainedVariance.toArray())
        loadings = np.asarray(model.pc.toArray())  # columns x components
        # Trace of the covariance with divisor n: the total variance the shares divide.
        total = float(sum((v or 0.0) for v in self.scaled.agg(*[F.var_pop(c).alias(c) for c in self.columns]).first()))
        return shares, loadings, total

    def importance(self, m: int = N_COMPONENTS_WEIGHTED, top: int = N_SELECTED) -> list[tuple[str, float, int]]:
        _, loadings, _ = self.pca()
        m = min(m, loadings.shape[1])
        weights = np.array([m + 1 - j for j in range(1, m + 1)], dtype=float)
        imp = (np.abs(loadings[:, :m]) * weights[None, :]).sum(axis=1)
        ranked = sorted(zip(self.columns, imp), key=lambda kv: (-kv[1], kv[0]))[:top]
        return [(name, float(v), i) for i, (name, v) in enumerate(ranked, start=1)]


def survey_dummy_levels(spark: SparkSession, base: str) -> DataFrame:
    rec = recoded(survey(spark, base))
    levels = dummy_levels(complete_rows(rec), [c for c in CATEGORICAL if c in rec.model_columns])
    return levels.select("column_name", "level", "n", "dummy_name")


def survey_pca_variance(spark: SparkSession, base: str) -> DataFrame:
    shares, _, total = SurveyDesign(spark, base).pca()
    cum = np.cumsum(shares)
    rows = [(i + 1, float(s * total), float(s), float(min(c, 1.0) if i < len(shares) - 1 else 1.0)) for i, (s, c) in enumerate(zip(shares, cum))]
    return spark.createDataFrame(rows, "component int, variance double, share double, cum_share double")


def survey_pca_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return spark.createDataFrame(SurveyDesign(spark, base).importance(), "column_name string, importance double, rank int")


def survey_pca_loadings(spark: SparkSession, base: str) -> DataFrame:
    """Loading of every design column on every principal component, the
    matrix behind the feature selection. A component's sign is arbitrary, so
    each is oriented to make its largest absolute loading positive (the
    first column wins a tie), which makes the table reproducible."""
    d = SurveyDesign(spark, base)
    shares, loadings, _ = d.pca()
    rows = []
    for j in range(loadings.shape[1]):
        v = loadings[:, j]
        sign = -1.0 if v[int(np.argmax(np.abs(v)))] < 0 else 1.0
        rows.extend((name, j + 1, float(sign * v[i]), float(shares[j])) for i, name in enumerate(d.columns))
    return spark.createDataFrame(rows, "column_name string, component int, loading double, component_share double")


def _segments(d: SurveyDesign, seed: int, k: int = 4, n_start: int = 25) -> DataFrame:
    selected = [name for name, _, _ in d.importance()]
    return K.kmeans(d.scaled, "resp_id", selected, k, n_start, seed).assignments


def survey_kmeans_segments(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return _segments(SurveyDesign(spark, base), seed)


def survey_cluster_fit_stats(spark: SparkSession, base: str, seed: int = 42, k: int = 4, n_start: int = 25) -> DataFrame:
    """Fit of the survey segments: per cluster its size and within-cluster sum
    of squares, with the total and between-cluster sums of squares and the
    between share of the total (how much of the spread the segments explain)."""
    d = SurveyDesign(spark, base)
    selected = [name for name, _, _ in d.importance()]
    fit = K.kmeans(d.scaled, "resp_id", selected, k, n_start, seed)
    rows = d.scaled.select("resp_id", *selected).join(fit.assignments, "resp_id")
    per = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), sum((F.var_pop(c) * F.count(c) for c in selected), F.lit(0.0)).alias("withinss"))
    between = fit.totss - fit.withinss
    share = between / fit.totss if fit.totss > 0 else None
    return per.select(
        F.col("cluster").cast("int"),
        F.col("n").cast("bigint"),
        "withinss",
        F.lit(fit.totss).alias("totss"),
        F.lit(between).alias("betweenss"),
        F.lit(share).cast("double").alias("between_share"),
    )


def segment_profile(rows: DataFrame, segments: DataFrame, cols: list[str], yes_no: list[str]) -> DataFrame:
    j = rows.join(segments, "resp_id")
    value = {c: (F.col(c).cast("int").cast("double") if c in yes_no else F.col(c).cast("double")) for c in cols}
    per = j.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.avg(value[c]).alias(c) for c in cols])
    structs = [F.struct(F.lit(c).alias("column_name"), round_half_even(F.col(c), 2).alias("mean")) for c in cols]
    return per.select("cluster", "n", F.explode(F.array(*structs)).alias("_r")).select("cluster", "_r.column_name", "n", "_r.mean")


def survey_segment_profile(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    d = SurveyDesign(spark, base)
    cols = [c for c in skip_unknown(d.rows, PROFILE) if c in d.rec.model_columns]
    return segment_profile(d.rows, _segments(d, seed), cols, d.rec.yes_no)


def survey_segmentation(spark: SparkSession, base: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """End-to-end: dates, recoding, sparse drop, model rows, dummies, scaling,
    PCA selection, k-means and profiles, each table written. Returns the
    profile table."""
    out = out or job_dir(spark, "survey_segmentation")
    survey_interview_dates(spark, base).write.mode("overwrite").parquet(f"{out}/dates")
    d = SurveyDesign(spark, base)
    d.rec.sparse.write.mode("overwrite").parquet(f"{out}/sparse_columns")
    numbered_rows(d.rec).write.mode("overwrite").parquet(f"{out}/model_rows")
    d.levels.write.mode("overwrite").parquet(f"{out}/dummy_levels")
    imp = d.importance()
    spark.createDataFrame(imp, "column_name string, importance double, rank int").write.mode("overwrite").parquet(f"{out}/selected_columns")
    seg = K.kmeans(d.scaled, "resp_id", [n for n, _, _ in imp], 4, 25, seed).assignments
    seg.write.mode("overwrite").parquet(f"{out}/segments")
    seg = spark.read.parquet(f"{out}/segments")
    cols = [c for c in skip_unknown(d.rows, PROFILE) if c in d.rec.model_columns]
    segment_profile(d.rows, seg, cols, d.rec.yes_no).write.mode("overwrite").parquet(f"{out}/profile")
    return spark.read.parquet(f"{out}/profile")


# ---- the same results in DuckDB SQL over a view named survey --------------

SURVEY_INTERVIEW_DATES_SQL = """
WITH d AS (
  SELECT resp_id, try_cast(
    try_cast(regexp_extract(IYEAR, '[0-9]+') AS INTEGER) || '-' || lpad(CAST(try_cast(regexp_extract(IMONTH, '[0-9]+') AS INTEGER) AS VARCHAR), 2, '0')
    || '-' || lpad(CAST(try_cast(regexp_extract(IDAY, '[0-9]+') AS INTEGER) AS VARCHAR), 2, '0') AS DATE) AS interview_date
  FROM survey
)
SELECT resp_id, interview_date, CAST(year(interview_date) AS INTEGER) AS year, CAST(month(interview_date) AS INTEGER) AS month,
       CAST(interview_date - (SELECT min(interview_date) FROM d) AS INTEGER) AS days_since_first
FROM d
"""

SURVEY_STATE_PREVALENCE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS condition, CAST(_STATE AS INTEGER) AS state, CAST(count(*) FILTER (WHERE {c} IN (1, 2)) AS BIGINT) AS n_answered,
       CASE WHEN count(*) FILTER (WHERE {c} IN (1, 2)) > 0 THEN count(*) FILTER (WHERE {c} = 1) / count(*) FILTER (WHERE {c} IN (1, 2)) END AS prevalence
       FROM survey GROUP BY _STATE"""
    for c in CONDITIONS
)

SURVEY_TOP_STATES_SQL = (
    "SELECT condition, state, prevalence, CAST(rk AS INTEGER) AS rank FROM (SELECT *, rank() OVER (PARTITION BY condition ORDER BY prevalence DESC) AS rk FROM ("
    + SURVEY_STATE_PREVALENCE_SQL
    + ") WHERE prevalence IS NOT NULL) WHERE rk <= 15"
)

SURVEY_BEHAVIOR_CONDITION_RISK_SQL = (
    "WITH answers AS ("
    + " UNION ALL ".join(
        f"SELECT '{b}' AS behavior, {b} AS level, '{c}' AS condition, _AGE80 AS age, CAST({c} = 1 AS INTEGER) AS yes FROM survey WHERE {b} IS NOT NULL AND {c} IN (1, 2)"
        for b in BEHAVIORS
        for c in CONDITIONS
    )
    + """), by_age AS (
  SELECT *, avg(yes) OVER (PARTITION BY behavior, condition, age) AS share FROM answers
)
SELECT behavior, CAST(level AS INTEGER) AS level, condition, CAST(count(*) AS BIGINT) AS n_answered, CAST(sum(yes) AS BIGINT) AS n_yes,
       avg(yes) AS prevalence, sum(share) AS expected, CASE WHEN sum(share) > 0 THEN sum(yes) / sum(share) END AS ratio
FROM by_age GROUP BY behavior, level, condition
"""
)

"""Loan-applicant jobs: profiling, cleaning and feature preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cleaning, profiling
from quarry.session import load, output_path

# Numeric features packed by assemble_features, in order.
ASSEMBLED = [
    "age", "salary", "successfully_credit_completed", "credit_completed_amount",
    "active_credits", "active_credits_amount", "credit_amount",
]


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "loan_applicants")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count and percent of each column holding NULLs, worst first."""
    return profiling.null_profile(applicants(spark, data_dir)).orderBy(F.desc("null_count"), "column_name")


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL values of each text column, most varied first."""
    return profiling.cardinality_profile(applicants(spark, data_dir)).orderBy(F.desc("n_distinct"), "column_name")


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, max_pct: float = 15.0, patterns: list[str] | None = None
) -> DataFrame:
    """Which columns a cleaning step keeps: null percent within the limit, no NULL in pattern-named ones."""
    return profiling.drop_sparse_columns(applicants(spark, data_dir), max_pct, patterns)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical NULLs filled with the most frequent value, monthly income with 0.0."""
    filled = cleaning.impute_missing(
        applicants(spark, data_dir), ["sex", "married", "housing_type"], {"monthly_income": 0.0}
    )
    return filled.select("applicant_id", "sex", "married", "housing_type", "monthly_income")


def derive_valid_ages(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Years employed at application; rows with a negative value are written aside, then dropped."""
    df = applicants(spark, data_dir)
    rejected = rejected or output_path(spark, "cleaning", "negative_years_employed")
    cleaning.negative_years_employed(df).write.mode("overwrite").parquet(rejected)
    return cleaning.derive_valid_ages(df).select("applicant_id", "years_employed")


def one_hot_columns(spark: SparkSession, data_dir: str, max_values: int = 28) -> DataFrame:
    """0/1 columns per level of each bounded text column; the text columns are dropped."""
    df = applicants(spark, data_dir)
    encoded = cleaning.one_hot_columns(df, max_values)
    numeric = [c for c in df.columns if c in encoded.columns and c != "applicant_id"]
    return encoded.drop(*numeric)


def string_index(spark: SparkSession, data_dir: str, column: str = "housing_type") -> DataFrame:
    """Frequency-ordered index of a category column, one row per applicant."""
    indexed = cleaning.string_index(applicants(spark, data_dir), column)
    return indexed.select("applicant_id", column, f"{column}_index")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven numeric columns packed, in order, into one feature array per applicant."""
    return cleaning.assemble_features(applicants(spark, data_dir), ASSEMBLED).select("applicant_id", "features")


# DuckDB statements stating what the loan queries return.
_LOAN_COLUMNS = [
    ("applicant_id", "bigint"), ("sex", "string"), ("married", "boolean"), ("age", "int"),
    ("salary", "double"), ("successfully_credit_completed", "int"), ("credit_completed_amount", "double"),
    ("active_credits", "int"), ("active_credits_amount", "double"), ("credit_amount", "double"),
    ("monthly_income", "double"), ("collateral_value", "double"), ("housing_type", "string"),
    ("region_code", "string"), ("channel", "string"), ("term_months", "int"),
    ("application_year", "int"), ("employed_since_year", "int"), ("is_credit_closed", "int"),
]

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    + (f"COUNT(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if t == "double" else f"COUNT(*) FILTER (WHERE {c} IS NULL)")
    + " AS null_count, 100.0 * "
    + (f"COUNT(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if t == "double" else f"COUNT(*) FILTER (WHERE {c} IS NULL)")
    + " / COUNT(*) AS null_pct FROM loan_applicants"
    for c, t in _LOAN_COLUMNS
)

NULL_PROFILE_SQL = f"SELECT * FROM ({_NULL_COUNTS}) WHERE null_count > 0"

DROP_SPARSE_COLUMNS_SQL = f"SELECT column_name, null_pct, null_pct <= 15 AS kept FROM ({_NULL_COUNTS})"

CARDINALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS n_distinct FROM loan_applicants"
    for c, t in _LOAN_COLUMNS if t == "string"
)

IMPUTE_MISSING_SQL = """
WITH m AS (
  SELECT (SELECT sex FROM loan_applicants WHERE sex IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1) AS sex,
         (SELECT married FROM loan_applicants WHERE married IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1) AS married,
         (SELECT housing_type FROM loan_applicants WHERE housing_type IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1)
           AS housing_type)
SELECT applicant_id, COALESCE(a.sex, m.sex) AS sex, COALESCE(a.married, m.married) AS married,
       COALESCE(a.housing_type, m.housing_type) AS housing_type, COALESCE(a.monthly_income, 0.0) AS monthly_income
FROM loan_applicants a, m
"""

DERIVE_VALID_AGES_SQL = """
SELECT applicant_id, CAST(application_year - employed_since_year AS INTEGER) AS years_employed
FROM loan_applicants
WHERE application_year - employed_since_year >= 0 OR application_year IS NULL OR employed_since_year IS NULL
"""

STRING_INDEX_SQL = """
WITH c AS (SELECT housing_type, COUNT(*) AS n FROM loan_applicants WHERE housing_type IS NOT NULL GROUP BY 1),
r AS (SELECT housing_type, CAST(row_number() OVER (ORDER BY n DESC, housing_type) - 1 AS DOUBLE) AS idx FROM c)
SELECT a.applicant_id, a.housing_type, r.idx AS housing_type_index
FROM loan_applicants a LEFT JOIN r ON r.housing_type = a.housing_type
"""

ASSEMBLE_FEATURES_SQL = """
SELECT applicant_id,
       CASE WHEN age IS NULL OR salary IS NULL OR successfully_credit_completed IS NULL
                 OR credit_completed_amount IS NULL OR active_credits IS NULL OR active_credits_amount IS NULL
                 OR credit_amount IS NULL THEN NULL
            ELSE [CAST(age AS DOUBLE), salary, CAST(successfully_credit_completed AS DOUBLE), credit_completed_amount,
                  CAST(active_credits AS DOUBLE), active_credits_amount, credit_amount] END AS features
FROM loan_applicants
"""

ONE_HOT_COLUMNS_SQL = """
SELECT applicant_id,
       CAST(COALESCE(sex = 'F', false) AS INTEGER) AS sex_F, CAST(COALESCE(sex = 'M', false) AS INTEGER) AS sex_M,
       CAST(COALESCE(housing_type = 'family', false) AS INTEGER) AS housing_type_family,
       CAST(COALESCE(housing_type = 'other', false) AS INTEGER) AS housing_type_other,
       CAST(COALESCE(housing_type = 'own', false) AS INTEGER) AS housing_type_own,
       CAST(COALESCE(housing_type = 'rent', false) AS INTEGER) AS housing_type_rent,
       CAST(COALESCE(channel = 'branch', false) AS INTEGER) AS channel_branch
FROM loan_applicants
"""


def regression_rmse(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """RMSE of a rule-based credit amount prediction (a multiple of salary)."""
    from quarry.operators import metrics

    df = applicants(spark, data_dir).select(
        "credit_amount", (F.col("salary") * F.lit(factor)).alias("prediction")
    )
    return metrics.regression_rmse(df, "credit_amount", "prediction")


REGRESSION_RMSE_SQL = """
SELECT COUNT(*) AS n, sqrt(avg((credit_amount - 3 * salary) * (credit_amount - 3 * salary))) AS rmse
FROM loan_applicants WHERE salary IS NOT NULL AND credit_amount IS NOT NULL
"""


# Candidate features for predicting credit_amount, in table order.
CANDIDATES = [
    "age", "salary", "successfully_credit_completed", "credit_completed_amount", "active_credits",
    "active_credits_amount", "monthly_income", "collateral_value", "term_months", "application_year",
    "employed_since_year", "is_credit_closed",
]
TARGET = "credit_amount"
CV_SEED = 42


def select_by_target_corr(spark: SparkSession, data_dir: str, threshold: float = 0.4) -> DataFrame:
    """Candidates ranked by absolute correlation with credit amount, with the keep decision."""
    from quarry.operators import regression

    sel = regression.select_by_target_corr(applicants(spark, data_dir), CANDIDATES, TARGET, threshold)
    return sel.orderBy(F.desc_nulls_first("abs_r"), "feature")


def _collinear_table(spark: SparkSession, df: DataFrame, target_threshold: float, threshold: float):
    from quarry.operators import regression

    sel = regression.select_by_target_corr(df, CANDIDATES, TARGET, target_threshold)
    kept = regression.kept_features(sel, CANDIDATES)
    corr = regression.correlation_matrix(df, kept)
    return kept, corr, regression.collinear_drops(kept, corr, threshold)


def drop_collinear(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Features kept at target threshold 0.03, each flagged when collinear with an earlier one."""
    kept, _, drops = _collinear_table(spark, applicants(spark, data_dir), 0.03, threshold)
    rows = [(f, i + 1, d) for i, (f, d) in enumerate(zip(kept, drops))]
    return spark.createDataFrame(rows, "feature string, position int, dropped boolean")


def default_cv_features(spark: SparkSession, df: DataFrame) -> list[str]:
    """Candidates that the null-percent cleaning step keeps."""
    sparse = profiling_keep(df)
    return [c for c in CANDIDATES if sparse.get(c, True)]


def profiling_keep(df: DataFrame, max_pct: float = 15.0) -> dict:
    from quarry.operators import profiling

    return {r["column_name"]: r["kept"] for r in profiling.drop_sparse_columns(df, max_pct).collect()}


def ols_cross_validate(spark: SparkSession, data_dir: str, k: int = 2, features: list[str] | None = None) -> DataFrame:
    """k-fold cross-validated OLS of credit amount: mean and population spread of fold RMSEs."""
    from quarry.operators import regression

    df = applicants(spark, data_dir)
    features = features or default_cv_features(spark, df)
    moments = regression.fold_moments(df, features, TARGET, "applicant_id", CV_SEED, [k])
    rmse, std = regression.cross_validate(moments, features, features, k)
    return spark.createDataFrame([(rmse, std)], "rmse double, std double")


def fold_count_sweep(spark: SparkSession, data_dir: str, feature: str = "salary", max_k: int = 14) -> DataFrame:
    """Cross-validated one-feature error for fold counts 1 to max_k, from one pass over the data."""
    from quarry.operators import regression

    ks = list(range(1, max_k + 1))
    moments = regression.fold_moments(applicants(spark, data_dir), [feature], TARGET, "applicant_id", CV_SEED, ks)
    rows = [(k, *regression.cross_validate(moments, [feature], [feature], k)) for k in ks]
    return spark.createDataFrame(rows, "folds int, rmse double, std double")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error across target-correlation and collinearity thresholds.

    One moments pass serves all 36 settings: correlations and every fold fit
    come from the same per-fold, per-null-pattern matrices.
    """
    from quarry.operators import regression

    df = applicants(spark, data_dir)
    moments = regression.fold_moments(df, CANDIDATES, TARGET, "applicant_id", CV_SEED, [2])
    corr, target_r = regression.correlations_from_moments(moments, CANDIDATES, 2)
    r = {f: (None if v is None else abs(v)) for f, v in target_r.items()}
    kept03 = [f for f in CANDIDATES if r[f] is None or r[f] >= 0.03]
    settings = [("target", round(0.05 * i, 2)) for i in range(16)] + [("target_fine", round(0.01 * i, 2)) for i in range(10)]
    rows = []
    for sweep, t in settings:
        subset = [f for f in CANDIDATES if r[f] is None or r[f] >= t]
        rows.append((sweep, t, len(subset), *regression.cross_validate(moments, CANDIDATES, subset, 2)))
    for i in range(10):
        t = round(0.5 + 0.05 * i, 2)
        drops = regression.collinear_drops(kept03, corr, t)
        subset = [f for f, d in zip(kept03, drops) if not d]
        rows.append(("collinear", t, len(subset), *regression.cross_validate(moments, CANDIDATES, subset, 2)))
    return spark.createDataFrame(rows, "sweep string, threshold double, features_used int, rmse double, std double")


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of five named feature sets on shared folds."""
    from quarry.operators import regression

    df = applicants(spark, data_dir)
    moments = regression.fold_moments(df, CANDIDATES, TARGET, "applicant_id", CV_SEED, [2])
    corr, target_r = regression.correlations_from_moments(moments, CANDIDATES, 2)
    kept = [f for f in CANDIDATES if target_r[f] is None or abs(target_r[f]) >= 0.03]
    drops = regression.collinear_drops(kept, corr, 0.8)
    sets = {
        "all": default_cv_features(spark, df),
        "credit_history": ["successfully_credit_completed", "credit_completed_amount", "active_credits", "active_credits_amount"],
        "income": ["salary", "monthly_income"],
        "selected": [f for f, d in zip(kept, drops) if not d],
        "one": ["salary"],
    }
    rows = [(name, len(cols), *regression.cross_validate(moments, CANDIDATES, cols, 2)) for name, cols in sets.items()]
    return spark.createDataFrame(rows, "feature_set string, n_features int, rmse double, std double")


def train_test_split(spark: SparkSession, data_dir: str, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Exactly round(ratio * n) applicants in 'train', chosen by a seeded shuffle of applicant_id."""
    from quarry.operators import splits

    return splits.exact_split(applicants(spark, data_dir).select("applicant_id"), ["applicant_id"], ratio, seed)


SELECT_BY_TARGET_CORR_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, abs_r, abs_r IS NULL OR abs_r >= 0.4 AS kept FROM ("
    f"SELECT abs(covar_samp(x, y) / NULLIF(stddev_samp(x) * stddev_samp(y), 0)) AS abs_r FROM ("
    f"SELECT CAST({c} AS DOUBLE) AS x, credit_amount AS y FROM loan_applicants "
    f"WHERE {c} IS NOT NULL AND credit_amount IS NOT NULL))"
    for c in CANDIDATES
)

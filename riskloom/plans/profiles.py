"""Data-quality profiles of the raw inputs, run before features are built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.time import ts_literal, utc_date
from riskloom.plans.features import applications
from riskloom.plans.recipe import AS_OF, DAYS_EMPLOYED_SENTINEL, KEY
from riskloom.sources.tables import read_table


WHITE_SPACE = " \t\n\r\f\v"


def column_profile(df: DataFrame, source: str, sentinels: dict[str, object] | None = None) -> DataFrame:
    """Rows, NULLs and special values per column, computed in one aggregate pass.

    Special values: the sentinel given for a column; for string columns, values
    that are empty or carry leading or trailing white space; otherwise 0.
    The wide single-row result is unpivoted with ``stack`` so the scan runs once.
    """
    sentinels = sentinels or {}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if f.name in sentinels:
            special = F.count_if(F.coalesce(c == F.lit(sentinels[f.name]), F.lit(False)))
        elif isinstance(f.dataType, T.StringType):
            special = F.count_if(c.isNotNull() & ((c == F.lit("")) | (F.trim(c, F.lit(WHITE_SPACE)) != c)))
        else:
            special = F.lit(0).cast("long")
        aggs.append(special.alias(f"s__{f.name}"))
    wide = df.agg(*aggs)
    names = [f.name for f in df.schema.fields]
    stack = "stack({n}, {parts}) as (column_name, nulls, special)".format(
        n=len(names),
        parts=", ".join(f"'{n}', `n__{n}`, `s__{n}`" for n in names),
    )
    return wide.selectExpr("__rows", stack).select(
        F.lit(source).alias("source"),
        "column_name",
        F.col("__rows").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.col("special").cast("long").alias("special"),
        (F.col("nulls") / F.col("__rows")).alias("null_rate"),
    )


def application_missing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and sentinel values per column of both application tables."""
    sentinels = {"DAYS_EMPLOYED": DAYS_EMPLOYED_SENTINEL}
    out = None
    for name in ("application_train", "application_test"):
        prof = column_profile(read_table(spark, source_dir, name), name, sentinels)
        out = prof if out is None else out.unionByName(prof)
    return out


def credit_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw credit status, its trimmed lower-case form, its rows and whether it counts as active."""
    bureau = read_table(spark, source_dir, "bureau")
    raw = F.col("CREDIT_ACTIVE")
    return bureau.groupBy(raw.alias("raw_status")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_status",
        F.lower(F.trim(F.col("raw_status"), F.lit(WHITE_SPACE))).alias("normalized"),
        "rows",
        F.coalesce(F.col("raw_status") == F.lit("Active"), F.lit(False)).alias("counts_as_active"),
    )


def orphan_bureau_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bureau applicants found in neither application table, with their credit counts.

    Bureau is aggregated per applicant first (map-side combined), so the anti join
    sees one row per applicant rather than every credit.
    """
    bureau = read_table(spark, source_dir, "bureau")
    per_key = bureau.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("SK_ID_BUREAU").alias("credits"),
        F.max("reported_at").alias("last_reported_at"),
    )
    known = applications(spark, source_dir).select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return per_key.join(known, KEY, "left_anti")


def application_revision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicants with at least two distinct rows: how many, over what period, how income moved."""
    train = read_table(spark, source_dir, "application_train").withColumn("source", F.lit("train"))
    test = read_table(spark, source_dir, "application_test").withColumn("source", F.lit("test"))
    rows = train.unionByName(test, allowMissingColumns=True).distinct()
    cutoff = ts_literal(AS_OF)
    return (
        rows.groupBy(KEY)
        .agg(
            F.max("source").alias("source"),
            F.count(F.lit(1)).alias("revisions"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
            F.count_if(F.col("updated_at") > cutoff).alias("after_cutoff"),
            F.min_by("AMT_INCOME_TOTAL", "updated_at").alias("first_income"),
            F.max_by("AMT_INCOME_TOTAL", "updated_at").alias("last_income"),
        )
        .where(F.col("revisions") >= 2)
    )


def bureau_rereported_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits reported more than once, with first and latest status and whether it changed."""
    bureau = read_table(spark, source_dir, "bureau").where(F.col("SK_ID_BUREAU").isNotNull()).distinct()
    # Reports at the same time are ordered by applicant, then status, so reruns agree.
    order = F.struct("reported_at", KEY, F.coalesce("CREDIT_ACTIVE", F.lit("")))
    agg = bureau.groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("reports"),
        F.max_by(KEY, order).alias(KEY),
        F.min_by("CREDIT_ACTIVE", order).alias("first_status"),
        F.max_by("CREDIT_ACTIVE", order).alias("latest_status"),
    )
    norm_first = F.lower(F.trim(F.col("first_status"), F.lit(WHITE_SPACE)))
    norm_last = F.lower(F.trim(F.col("latest_status"), F.lit(WHITE_SPACE)))
    return agg.where(F.col("reports") >= 2).select(
        "SK_ID_BUREAU", KEY, "reports", "first_status", "latest_status",
        (~norm_first.eqNullSafe(norm_last)).alias("status_changed"),
    )


# --- reference SQL (DuckDB, input tables as views; timestamps as naive UTC) --------------

_TRAIN_COLUMNS = [
    ("SK_ID_CURR", "num"), ("TARGET", "num"), ("NAME_CONTRACT_TYPE", "str"), ("CODE_GENDER", "str"),
    ("AMT_INCOME_TOTAL", "num"), ("AMT_CREDIT", "num"), ("AMT_ANNUITY", "num"), ("AMT_GOODS_PRICE", "num"),
    ("DAYS_BIRTH", "num"), ("DAYS_EMPLOYED", "sentinel"), ("NAME_INCOME_TYPE", "str"), ("ORGANIZATION_TYPE", "str"),
    ("updated_at", "num"),
]


def _profile_sql(table: str, columns) -> str:
    parts = []
    for name, kind in columns:
        special = {
            "num": "0",
            "sentinel": f"count(*) FILTER (WHERE {name} = {DAYS_EMPLOYED_SENTINEL})",
            "str": f"count(*) FILTER (WHERE {name} IS NOT NULL AND ({name} = '' OR trim({name}) <> {name}))",
        }[kind]
        parts.append(
            f"SELECT '{table}' AS source, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, CAST({special} AS BIGINT) AS special, "
            f"count(*) FILTER (WHERE {name} IS NULL) / count(*) AS null_rate FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


APPLICATION_MISSING_RATES_SQL = (
    _profile_sql("application_train", _TRAIN_COLUMNS)
    + "\nUNION ALL\n"
    + _profile_sql("application_test", [c for c in _TRAIN_COLUMNS if c[0] != "TARGET"])
)

CREDIT_STATUS_PROFILE_SQL = """
SELECT CREDIT_ACTIVE AS raw_status, lower(trim(CREDIT_ACTIVE)) AS normalized, count(*) AS rows,
       coalesce(CREDIT_ACTIVE = 'Active', false) AS counts_as_active
FROM bureau GROUP BY CREDIT_ACTIVE
"""

ORPHAN_BUREAU_CREDITS_SQL = """
SELECT SK_ID_CURR, count(*) AS rows, count(DISTINCT SK_ID_BUREAU) AS credits,
       max(reported_at) AT TIME ZONE 'UTC' AS last_reported_at
FROM bureau
WHERE SK_ID_CURR IS NOT NULL
  AND SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL
                         UNION SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL)
GROUP BY SK_ID_CURR
"""

APPLICATION_REVISION_AUDIT_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM (
    SELECT SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY,
           AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_EMPLOYED, NAME_INCOME_TYPE, ORGANIZATION_TYPE, updated_at,
           'train' AS source
    FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, NULL, NAME_CONTRACT_TYPE, CODE_GENDER, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY,
           AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_EMPLOYED, NAME_INCOME_TYPE, ORGANIZATION_TYPE, updated_at, 'test'
    FROM application_test)
)
SELECT SK_ID_CURR, max(source) AS source, count(*) AS revisions,
       min(updated_at) AT TIME ZONE 'UTC' AS first_updated_at, max(updated_at) AT TIME ZONE 'UTC' AS last_updated_at,
       count(*) FILTER (WHERE updated_at > TIMESTAMPTZ '2018-01-01 00:00:00+00') AS after_cutoff,
       arg_min_null(AMT_INCOME_TOTAL, updated_at) AS first_income, arg_max_null(AMT_INCOME_TOTAL, updated_at) AS last_income
FROM rows GROUP BY SK_ID_CURR HAVING count(*) >= 2
"""

BUREAU_REREPORTED_CREDITS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM bureau WHERE SK_ID_BUREAU IS NOT NULL)
SELECT SK_ID_BUREAU, arg_max(SK_ID_CURR, (reported_at, SK_ID_CURR, coalesce(CREDIT_ACTIVE, ''))) AS SK_ID_CURR,
       count(*) AS reports,
       arg_min_null(CREDIT_ACTIVE, (reported_at, SK_ID_CURR, coalesce(CREDIT_ACTIVE, ''))) AS first_status,
       arg_max_null(CREDIT_ACTIVE, (reported_at, SK_ID_CURR, coalesce(CREDIT_ACTIVE, ''))) AS latest_status,
       lower(trim(arg_min_null(CREDIT_ACTIVE, (reported_at, SK_ID_CURR, coalesce(CREDIT_ACTIVE, '')))))
         IS DISTINCT FROM
       lower(trim(arg_max_null(CREDIT_ACTIVE, (reported_at, SK_ID_CURR, coalesce(CREDIT_ACTIVE, ''))))) AS status_changed
FROM rows GROUP BY SK_ID_BUREAU HAVING count(*) >= 2
"""


def bureau_skew_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of report arrival: rows, applicants, and the largest applicant's share of rows.

    Sizes skew handling from the data: a share near one third means one key would
    dominate a task under a plain per-key window. Counted per (month, applicant)
    first, so the hot applicant is one partial row per task.
    """
    bureau = read_table(spark, source_dir, "bureau")
    month = F.trunc(utc_date(F.col("reported_at")), "month")
    per_key = bureau.groupBy(month.alias("month"), KEY).agg(F.count(F.lit(1)).alias("n"))
    top = F.max_by(F.col(KEY), F.struct(F.col("n"), -F.col(KEY)))
    return per_key.groupBy("month").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("applicants"),
        top.alias("top_applicant"),
        F.max("n").alias("top_rows"),
    ).withColumn("top_share", F.col("top_rows") / F.col("rows"))


BUREAU_SKEW_PROFILE_SQL = """
WITH k AS (
  SELECT date_trunc('month', CAST(reported_at AT TIME ZONE 'UTC' AS DATE)) AS month, SK_ID_CURR, count(*) AS n
  FROM bureau GROUP BY ALL
)
SELECT CAST(month AS DATE) AS month, sum(n) AS rows, count(*) AS applicants,
       arg_max(SK_ID_CURR, (n, -SK_ID_CURR)) AS top_applicant, max(n) AS top_rows, max(n) / sum(n) AS top_share
FROM k GROUP BY month
"""

"""Feature jobs: feature tables, point-in-time retrieval, training sets, online store.

Every job takes ``(spark, source_dir)``: ``source_dir`` holds the input tables as
``<name>.parquet``; derived tables are written under the session's shared
checkpoint folder (see :mod:`riskloom.sources.storage`) and read back, so each
job's result is what a later job would read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.time import next_month, ts_literal, utc, utc_date
from riskloom.operators.asof import AsOfView, asof_join, asof_join_views, asof_rollup, next_time
from riskloom.operators.features import (
    credit_count,
    exact_match_count,
    fill_missing,
    project_view,
    resolve_feature_refs,
    rollup_per_key,
    stamp_event_time,
)
from riskloom.plans.recipe import (
    APPLICATION_FEATURES,
    APPLICATION_TABLE_SCHEMA,
    APPLICATION_VIEW,
    AS_OF,
    BUREAU_FEATURES,
    BUREAU_VIEW,
    EMPLOYER_GROUP,
    KEY,
    LABEL,
    MONTHLY_GROUP_VIEW,
    MONTHLY_REPORTS_VIEW,
    MODEL_FEATURES,
    TRAINING_FEATURE_REFS,
)
from riskloom.sources import snapshots, storage
from riskloom.sources.change_table import ChangeTable
from riskloom.sources.online_store import OnlineStore
from riskloom.sources.rollup_store import RollupStore
from riskloom.sources.tables import read_table

APP_COLS = [KEY, *APPLICATION_FEATURES]


def applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both application tables stacked by column name; test rows get a NULL TARGET."""
    train = read_table(spark, source_dir, "application_train")
    test = read_table(spark, source_dir, "application_test")
    return train.unionByName(test, allowMissingColumns=True)


def application_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, five application features and ``updated_at`` of every application row."""
    return applications(spark, source_dir).select(*APP_COLS, "updated_at")


# --- feature tables --------------------------------------------------------------

def application_features_path(spark: SparkSession, source_dir: str) -> str:
    return f"{storage.workspace(spark, source_dir)}/application_features"


def bureau_features_path(spark: SparkSession, source_dir: str) -> str:
    return f"{storage.workspace(spark, source_dir)}/bureau_features"


def application_features_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projection of every application row onto key and five features, stamped as of 2018-01-01."""
    return stamp_event_time(applications(spark, source_dir).select(*APP_COLS), ts_literal(AS_OF))


def build_application_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the application feature table: every row of both tables, projected and stamped.

    Nothing is filtered or deduplicated; revisions and repeats are kept.
    """
    path = application_features_path(spark, source_dir)
    return snapshots.replace_versioned(application_features_frame(spark, source_dir), path)


def bureau_rollup(bureau: DataFrame) -> DataFrame:
    """Per-applicant bureau features: credit count, exact-'Active' count, mean end date, two sums."""
    return rollup_per_key(bureau, KEY)


def build_bureau_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the bureau feature table: one row per applicant found in bureau, stamped as of 2018-01-01."""
    bureau = read_table(spark, source_dir, "bureau")
    path = bureau_features_path(spark, source_dir)
    return snapshots.replace_versioned(stamp_event_time(bureau_rollup(bureau), ts_literal(AS_OF)), path)


def bureau_store(spark: SparkSession, path: str) -> RollupStore:
    """The bureau features as sums that can be added up over parts of the reports."""
    return RollupStore(spark, path, key=KEY, time_col="reported_at", sums={
        "credits": credit_count(),
        "active": exact_match_count(),
        "enddate_sum": F.sum("DAYS_CREDIT_ENDDATE"),
        "enddates": F.count("DAYS_CREDIT_ENDDATE"),
        "amount": F.sum("AMT_CREDIT_SUM"),
        "overdue": F.sum("AMT_CREDIT_SUM_OVERDUE"),
    })


def refresh_bureau_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the bureau features twice: with the reports up to 2018-01-01, then only with the later ones.

    ``refreshed`` tells which applicants the second refresh met.
    """
    store = bureau_store(spark, storage.fresh_dir(spark, source_dir, "bureau_rollup"))
    bureau = read_table(spark, source_dir, "bureau")
    store.refresh(bureau, utc(AS_OF))
    store.refresh(bureau)
    values = (F.col("credits"), F.col("active"), F.when(F.col("enddates") > 0, F.col("enddate_sum") / F.col("enddates")),
              F.col("amount"), F.col("overdue"))
    return store.read().select(KEY, *[v.alias(name) for v, name in zip(values, BUREAU_FEATURES)], "refreshed")


# --- training set ---------------------------------------------------------------

def _with_entity(df: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, str]:
    """The frame and the column holding its entity; several keys become one, null if any of them is."""
    if len(keys) == 1:
        return df, keys[0]
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    return df.withColumn("_entity", F.when(known, F.struct(*keys))), "_entity"


def historical_features(spine: DataFrame, views: dict, refs: list[str], spine_time: str) -> DataFrame:
    """Point-in-time retrieval of ``view:feature`` references for every spine row.

    ``views`` maps a view name to ``(FeatureView, source DataFrame)``. Each view is
    joined as of the spine time independently, by its entity's keys, which the
    spine holds too; views of one entity share one as-of pass. The output keeps the
    spine's columns and adds the bare feature names in reference order.
    """
    resolved = resolve_feature_refs([v for v, _ in views.values()], refs)
    passes: dict[tuple[str, ...], list[AsOfView]] = {}
    for name, (view, source) in views.items():
        if wanted := [f for v, f in resolved if v.name == name]:
            rows, _ = _with_entity(project_view(source, view), view.entity.join_keys)
            passes.setdefault(view.entity.join_keys, []).append(AsOfView(rows, view.timestamp_field, wanted))
    out = spine
    for keys, sources in passes.items():
        rows, key = _with_entity(out, keys)
        out = asof_join_views(rows, sources, key=key, spine_time=spine_time).drop("_entity")
    return out.select(*spine.columns, *[f for _, f in resolved])


def training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled training rows: each label row's ten features as known on 2018-01-01.

    Builds both feature tables first, derives the label spine, retrieves both
    views point in time, joins the labels on the key alone (a key with k rows
    yields k*k rows; the label table is used as given) and sets NULLs to 0.
    """
    app_table = build_application_features(spark, source_dir)
    bureau_table = build_bureau_features(spark, source_dir)
    train = read_table(spark, source_dir, "application_train")
    spine = stamp_event_time(train.select(KEY), ts_literal(AS_OF))
    views = {
        APPLICATION_VIEW.name: (APPLICATION_VIEW, app_table),
        BUREAU_VIEW.name: (BUREAU_VIEW, bureau_table),
    }
    feats = historical_features(spine, views, TRAINING_FEATURE_REFS, "event_timestamp")
    labels = train.select(KEY, LABEL)
    joined = feats.join(labels, KEY, "inner").select(KEY, *MODEL_FEATURES, LABEL)
    return fill_missing(joined, [*MODEL_FEATURES, LABEL], 0.0)


def training_set_path(spark: SparkSession, source_dir: str) -> str:
    return f"{storage.workspace(spark, source_dir)}/training_set"


def build_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the labelled training table (a new snapshot) and return it as read back."""
    return snapshots.replace_versioned(training_frame(spark, source_dir), training_set_path(spark, source_dir))


def point_in_time_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leakage-free rows: each labelled revision with the bureau rollup of reports up to its time.

    Reports received after a revision never contribute. The running rollup is an
    as-of running sum, so a hot applicant is spread over its time buckets.
    """
    train = read_table(spark, source_dir, "application_train").where(F.col(LABEL).isNotNull())
    spine = train.select(KEY, "updated_at", *APPLICATION_FEATURES, LABEL)
    bureau = read_table(spark, source_dir, "bureau")
    one = F.lit(1.0)
    zero = F.lit(0.0)

    def flag(cond):
        return F.when(cond, one).otherwise(zero)

    measures = {
        "n_rows": one,
        "n_ids": flag(F.col("SK_ID_BUREAU").isNotNull()),
        "n_active": flag(F.coalesce(F.col("CREDIT_ACTIVE") == "Active", F.lit(False))),
        "s_end": F.coalesce(F.col("DAYS_CREDIT_ENDDATE"), zero),
        "n_end": flag(F.col("DAYS_CREDIT_ENDDATE").isNotNull()),
        "s_amt": F.coalesce(F.col("AMT_CREDIT_SUM"), zero),
        "n_amt": flag(F.col("AMT_CREDIT_SUM").isNotNull()),
        "s_over": F.coalesce(F.col("AMT_CREDIT_SUM_OVERDUE"), zero),
        "n_over": flag(F.col("AMT_CREDIT_SUM_OVERDUE").isNotNull()),
    }
    rolled = asof_rollup(spine, bureau, key=KEY, spine_time="updated_at", event_time="reported_at", measures=measures)
    any_rows = F.col("n_rows") > 0

    def when_any(expr):
        return F.when(any_rows, expr)

    return rolled.select(
        KEY, "updated_at", *APPLICATION_FEATURES,
        when_any(F.col("n_ids").cast("long")).alias("bureau_credit_count"),
        when_any(F.col("n_active").cast("long")).alias("bureau_credit_active_count"),
        when_any(F.when(F.col("n_end") > 0, F.col("s_end") / F.col("n_end"))).alias("bureau_credit_days_enddate_mean"),
        when_any(F.when(F.col("n_amt") > 0, F.col("s_amt"))).alias("bureau_amt_credit_sum"),
        when_any(F.when(F.col("n_over") > 0, F.col("s_over"))).alias("bureau_amt_credit_sum_overdue"),
        LABEL,
    )


def multi_entity_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled revisions with last known monthly features of the applicant and of the income and employer group."""
    train, bureau = read_table(spark, source_dir, "application_train"), read_table(spark, source_dir, "bureau")
    reports = bureau.groupBy(KEY, next_month(F.col("reported_at")).alias("known_from")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("AMT_CREDIT_SUM_OVERDUE").alias("overdue"))
    groups = train.groupBy(*EMPLOYER_GROUP.join_keys, next_month(F.col("updated_at")).alias("known_from")).agg(
        F.count(F.lit(1)).alias("applications"), F.avg("AMT_CREDIT").alias("mean_credit"))
    spine = train.where(F.col(LABEL).isNotNull()).select(KEY, "updated_at", *EMPLOYER_GROUP.join_keys, LABEL)
    views = {v.name: (v, rows) for v, rows in ((MONTHLY_REPORTS_VIEW, reports), (MONTHLY_GROUP_VIEW, groups))}
    refs = [f"{name}:{feature}" for name, (view, _) in views.items() for feature in view.feature_names]
    found = historical_features(spine, views, refs, "updated_at")
    return found.select(*[c for c in found.columns if c != LABEL], LABEL)


def point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each bureau report, the applicant's application features as known when it arrived."""
    spine = read_table(spark, source_dir, "bureau").select(KEY, "SK_ID_BUREAU", "reported_at")
    features = application_feature_rows(spark, source_dir)
    return asof_join(
        spine, features, key=KEY, spine_time="reported_at", feature_time="updated_at",
        feature_cols=APPLICATION_FEATURES, matched_col="matched",
    )


# --- online store ---------------------------------------------------------------------

def online_store(spark: SparkSession, path: str) -> OnlineStore:
    return OnlineStore(spark, path, key=KEY, time_col="updated_at", value_cols=APPLICATION_FEATURES)


def materialized_snapshot(spark: SparkSession, source_dir: str, end: str = AS_OF) -> DataFrame:
    """Load a fresh online store up to ``end`` and return its snapshot."""
    store = online_store(spark, storage.fresh_dir(spark, source_dir, "online_store"))
    store.materialize(application_feature_rows(spark, source_dir), utc(end))
    return store.current().select(*APP_COLS, "updated_at")


def materialize_online_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The online store after a first load up to 2018-01-01: newest application row per applicant."""
    return materialized_snapshot(spark, source_dir)


def materialize_online_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two loads: up to 2017-07-01, then only the rows after it up to 2018-01-01, upserted."""
    store = online_store(spark, storage.fresh_dir(spark, source_dir, "online_store"))
    rows = application_feature_rows(spark, source_dir)
    store.materialize(rows, utc("2017-07-01 00:00:00"))
    store.materialize(rows, utc(AS_OF))
    store.materialize(rows, utc(AS_OF))  # same end again: no new snapshot
    return store.current().select(*APP_COLS, "updated_at")


def online_feature_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current features for the applicant each scoring request names; unknown keys give NULLs."""
    store = online_store(spark, storage.fresh_dir(spark, source_dir, "online_store"))
    store.materialize(application_feature_rows(spark, source_dir), utc(AS_OF))
    requests = read_table(spark, source_dir, "prediction_requests").select("request_id", KEY)
    return store.lookup(requests).select("request_id", KEY, *APPLICATION_FEATURES, "updated_at", "found")


# --- versioned feature tables -------------------------------------------------------------

SNAPSHOT_CUTOFFS = {1: "2017-01-01 00:00:00", 2: "2017-07-01 00:00:00", 3: "2018-01-01 00:00:00"}


def feature_snapshot_as_of(spark: SparkSession, source_dir: str, as_of: int = 2) -> DataFrame:
    """Build the bureau features as numbered snapshots and read back the one current at ``as_of``."""
    path = storage.fresh_dir(spark, source_dir, "bureau_feature_snapshots")
    bureau = read_table(spark, source_dir, "bureau")
    for sid, cutoff in SNAPSHOT_CUTOFFS.items():
        rows = bureau.where(F.col("reported_at") < ts_literal(cutoff))
        snapshots.write_snapshot(bureau_rollup(rows), path, snapshot_id=sid, meta={"cutoff": cutoff})
    sid, table = snapshots.read_as_of(spark, path, as_of)
    return table.select(F.lit(sid).cast("long").alias("snapshot_id"), KEY, *BUREAU_FEATURES)


def feature_snapshot_changes(spark: SparkSession, source_dir: str, old: int = 1, new: int = 3) -> DataFrame:
    """Build the same snapshots of the bureau features, each stored as changes, and list what changed between two."""
    table = ChangeTable(spark, storage.fresh_dir(spark, source_dir, "bureau_feature_changes"), KEY)
    bureau = read_table(spark, source_dir, "bureau")
    for sid, cutoff in SNAPSHOT_CUTOFFS.items():
        table.write(bureau_rollup(bureau.where(F.col("reported_at") < ts_literal(cutoff))), sid, meta={"cutoff": cutoff})
    return table.changes(old, new).select(KEY, "feature", "old_value", "new_value", "added")


def schema_checked_feature_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offer four candidate application feature tables to a schema-checked write.

    Only a candidate whose names and types equal the declared schema replaces the
    table; a refused one leaves it unchanged.
    """
    built = build_application_features(spark, source_dir)
    cast = built.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in APPLICATION_TABLE_SCHEMA.fields])
    candidates = {
        "cast": cast,
        "raw": built,
        "no_annuity": cast.drop("AMT_ANNUITY"),
        "extra": cast.withColumn("updated_at", F.col("event_timestamp")),
    }
    path = f"{storage.workspace(spark, source_dir)}/application_features_checked"
    results = []
    for name, df in candidates.items():
        try:
            check = snapshots.schema_checked_replace(df, path, APPLICATION_TABLE_SCHEMA)
        except snapshots.SchemaMismatch as err:
            results.append((name, False, list(err.problems)))
        else:
            results.append((name, check.accepted, list(check.problems)))
    schema = T.StructType([
        T.StructField("candidate", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("problems", T.ArrayType(T.StringType())),
    ])
    return spark.createDataFrame(results, schema)


def application_history_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of every distinct application row (exact repeats collapsed).

    ``valid_to`` is the next later ``updated_at`` of the same applicant, found over
    distinct (applicant, time) pairs in time buckets, then joined back.
    """
    rows = applications(spark, source_dir).distinct().select(*APP_COLS, "updated_at")
    nxt = next_time(rows, key=KEY, time_col="updated_at", out_col="valid_to")
    return (
        rows.join(nxt, [KEY, "updated_at"], "left")
        .select(*APP_COLS, F.col("updated_at").alias("valid_from"), "valid_to",
                F.col("valid_to").isNull().alias("is_current"))
    )


def application_feature_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the application history table and return it as read back."""
    path = f"{storage.workspace(spark, source_dir)}/application_feature_history"
    return snapshots.replace_versioned(application_history_frame(spark, source_dir), path)


# --- reference SQL (DuckDB, input tables as views; timestamps as naive UTC) --------------

APPLICATION_FEATURES_SQL = """
SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED,
       TIMESTAMP '2018-01-01 00:00:00' AS event_timestamp
FROM application_train
UNION ALL
SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED,
       TIMESTAMP '2018-01-01 00:00:00'
FROM application_test
"""

BUREAU_FEATURES_SQL = """
SELECT SK_ID_CURR,
       count(SK_ID_BUREAU) AS bureau_credit_count,
       CAST(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BIGINT) AS bureau_credit_active_count,
       avg(DAYS_CREDIT_ENDDATE) AS bureau_credit_days_enddate_mean,
       sum(AMT_CREDIT_SUM) AS bureau_amt_credit_sum,
       sum(AMT_CREDIT_SUM_OVERDUE) AS bureau_amt_credit_sum_overdue,
       TIMESTAMP '2018-01-01 00:00:00' AS event_timestamp
FROM bureau
GROUP BY SK_ID_CURR
"""

# Ties among an applicant's rows (all stamped alike) go to the greatest values, NULLs lowest.
TRAINING_SET_SQL = """
WITH app AS (
  SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED FROM application_test
), app1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY
      AMT_INCOME_TOTAL DESC NULLS LAST, AMT_CREDIT DESC NULLS LAST, AMT_ANNUITY DESC NULLS LAST,
      DAYS_BIRTH DESC NULLS LAST, DAYS_EMPLOYED DESC NULLS LAST) AS rn
    FROM app WHERE SK_ID_CURR IS NOT NULL) WHERE rn = 1
), bur AS (
  SELECT SK_ID_CURR, count(SK_ID_BUREAU) AS c, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS a,
         avg(DAYS_CREDIT_ENDDATE) AS m, sum(AMT_CREDIT_SUM) AS s, sum(AMT_CREDIT_SUM_OVERDUE) AS o
  FROM bureau GROUP BY SK_ID_CURR
), spine AS (SELECT SK_ID_CURR FROM application_train)
SELECT s.SK_ID_CURR,
       CAST(coalesce(CAST(a.AMT_INCOME_TOTAL AS FLOAT), 0) AS FLOAT) AS AMT_INCOME_TOTAL,
       CAST(coalesce(CAST(a.AMT_CREDIT AS FLOAT), 0) AS FLOAT) AS AMT_CREDIT,
       CAST(coalesce(CAST(a.AMT_ANNUITY AS FLOAT), 0) AS FLOAT) AS AMT_ANNUITY,
       coalesce(a.DAYS_BIRTH, 0) AS DAYS_BIRTH,
       coalesce(a.DAYS_EMPLOYED, 0) AS DAYS_EMPLOYED,
       CAST(coalesce(b.c, 0) AS BIGINT) AS bureau_credit_count,
       CAST(coalesce(b.a, 0) AS BIGINT) AS bureau_credit_active_count,
       CAST(coalesce(CAST(b.m AS FLOAT), 0) AS FLOAT) AS bureau_credit_days_enddate_mean,
       CAST(coalesce(CAST(b.s AS FLOAT), 0) AS FLOAT) AS bureau_amt_credit_sum,
       CAST(coalesce(CAST(b.o AS FLOAT), 0) AS FLOAT) AS bureau_amt_credit_sum_overdue,
       coalesce(l.TARGET, 0) AS TARGET
FROM spine s
LEFT JOIN app1 a ON a.SK_ID_CURR = s.SK_ID_CURR
LEFT JOIN bur b ON b.SK_ID_CURR = s.SK_ID_CURR
JOIN (SELECT SK_ID_CURR, TARGET FROM application_train) l ON l.SK_ID_CURR = s.SK_ID_CURR
"""

POINT_IN_TIME_JOIN_SQL = """
WITH f AS (
  SELECT SK_ID_CURR, updated_at, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED
  FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, updated_at, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED
  FROM application_test
)
SELECT b.SK_ID_CURR, b.SK_ID_BUREAU, b.reported_at AT TIME ZONE 'UTC' AS reported_at,
       f.AMT_INCOME_TOTAL, f.AMT_CREDIT, f.AMT_ANNUITY, f.DAYS_BIRTH, f.DAYS_EMPLOYED,
       f.updated_at IS NOT NULL AS matched
FROM bureau b ASOF LEFT JOIN f ON b.SK_ID_CURR = f.SK_ID_CURR AND b.reported_at >= f.updated_at
"""

POINT_IN_TIME_TRAINING_SET_SQL = """
WITH spine AS (
  SELECT *, row_number() OVER () AS rid FROM application_train WHERE TARGET IS NOT NULL
)
SELECT s.SK_ID_CURR, any_value(s.updated_at) AT TIME ZONE 'UTC' AS updated_at,
       any_value(s.AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL, any_value(s.AMT_CREDIT) AS AMT_CREDIT,
       any_value(s.AMT_ANNUITY) AS AMT_ANNUITY, any_value(s.DAYS_BIRTH) AS DAYS_BIRTH,
       any_value(s.DAYS_EMPLOYED) AS DAYS_EMPLOYED,
       CASE WHEN count(b.SK_ID_CURR) > 0 THEN count(b.SK_ID_BUREAU) END AS bureau_credit_count,
       CASE WHEN count(b.SK_ID_CURR) > 0 THEN CAST(count(*) FILTER (WHERE b.CREDIT_ACTIVE = 'Active') AS BIGINT) END
         AS bureau_credit_active_count,
       avg(b.DAYS_CREDIT_ENDDATE) AS bureau_credit_days_enddate_mean,
       sum(b.AMT_CREDIT_SUM) AS bureau_amt_credit_sum,
       sum(b.AMT_CREDIT_SUM_OVERDUE) AS bureau_amt_credit_sum_overdue,
       any_value(s.TARGET) AS TARGET
FROM spine s
LEFT JOIN bureau b ON b.SK_ID_CURR = s.SK_ID_CURR AND b.reported_at <= s.updated_at
GROUP BY s.rid, s.SK_ID_CURR
"""

ONLINE_SNAPSHOT_SQL = """
WITH f AS (
  SELECT SK_ID_CURR, updated_at, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED
  FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, updated_at, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED
  FROM application_test
)
SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED,
       updated_at AT TIME ZONE 'UTC' AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY updated_at DESC,
    AMT_INCOME_TOTAL DESC NULLS LAST, AMT_CREDIT DESC NULLS LAST, AMT_ANNUITY DESC NULLS LAST,
    DAYS_BIRTH DESC NULLS LAST, DAYS_EMPLOYED DESC NULLS LAST) AS rn
  FROM f WHERE SK_ID_CURR IS NOT NULL AND updated_at <= TIMESTAMPTZ '2018-01-01 00:00:00+00'
) WHERE rn = 1
"""

ONLINE_LOOKUP_SQL = """
WITH snap AS (""" + ONLINE_SNAPSHOT_SQL + """)
SELECT r.request_id, r.SK_ID_CURR, s.AMT_INCOME_TOTAL, s.AMT_CREDIT, s.AMT_ANNUITY, s.DAYS_BIRTH,
       s.DAYS_EMPLOYED, s.updated_at, s.SK_ID_CURR IS NOT NULL AS found
FROM prediction_requests r LEFT JOIN snap s ON s.SK_ID_CURR = r.SK_ID_CURR
"""

FEATURE_SNAPSHOT_AS_OF_SQL = """
SELECT CAST(2 AS BIGINT) AS snapshot_id, SK_ID_CURR,
       count(SK_ID_BUREAU) AS bureau_credit_count,
       CAST(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BIGINT) AS bureau_credit_active_count,
       avg(DAYS_CREDIT_ENDDATE) AS bureau_credit_days_enddate_mean,
       sum(AMT_CREDIT_SUM) AS bureau_amt_credit_sum,
       sum(AMT_CREDIT_SUM_OVERDUE) AS bureau_amt_credit_sum_overdue
FROM bureau WHERE reported_at < TIMESTAMPTZ '2017-07-01 00:00:00+00'
GROUP BY SK_ID_CURR
"""

MULTI_ENTITY_TRAINING_SET_SQL = """
WITH reports AS (
  SELECT SK_ID_CURR, date_trunc('month', reported_at AT TIME ZONE 'UTC') + INTERVAL 1 month AS known_from,
         count(*) AS reports, sum(AMT_CREDIT_SUM_OVERDUE) AS overdue
  FROM bureau GROUP BY 1, 2
), groups AS (
  SELECT NAME_INCOME_TYPE, ORGANIZATION_TYPE,
         date_trunc('month', updated_at AT TIME ZONE 'UTC') + INTERVAL 1 month AS known_from,
         count(*) AS applications, avg(AMT_CREDIT) AS mean_credit
  FROM application_train GROUP BY 1, 2, 3
), spine AS (
  SELECT SK_ID_CURR, updated_at AT TIME ZONE 'UTC' AS updated_at, NAME_INCOME_TYPE, ORGANIZATION_TYPE, TARGET
  FROM application_train WHERE TARGET IS NOT NULL
)
SELECT s.SK_ID_CURR, s.updated_at, s.NAME_INCOME_TYPE, s.ORGANIZATION_TYPE,
       r.reports, r.overdue, g.applications, g.mean_credit, s.TARGET
FROM spine s
ASOF LEFT JOIN reports r ON r.SK_ID_CURR = s.SK_ID_CURR AND s.updated_at >= r.known_from
ASOF LEFT JOIN groups g ON g.NAME_INCOME_TYPE = s.NAME_INCOME_TYPE AND g.ORGANIZATION_TYPE = s.ORGANIZATION_TYPE
  AND s.updated_at >= g.known_from
"""

REFRESHED_BUREAU_FEATURES_SQL = """
SELECT f.* EXCLUDE (event_timestamp), r.refreshed
FROM (""" + BUREAU_FEATURES_SQL + """) f
JOIN (SELECT SK_ID_CURR, bool_or(reported_at > TIMESTAMPTZ '2018-01-01 00:00:00+00') AS refreshed
      FROM bureau GROUP BY SK_ID_CURR) r ON r.SK_ID_CURR IS NOT DISTINCT FROM f.SK_ID_CURR
"""

FEATURE_SNAPSHOT_CHANGES_SQL = """
WITH early AS (SELECT * FROM bureau WHERE reported_at < TIMESTAMPTZ '2017-01-01 00:00:00+00'),
late AS (SELECT * FROM bureau WHERE reported_at < TIMESTAMPTZ '2018-01-01 00:00:00+00'),
a AS (""" + BUREAU_FEATURES_SQL.replace("FROM bureau", "FROM early") + """),
b AS (""" + BUREAU_FEATURES_SQL.replace("FROM bureau", "FROM late") + """),
pairs AS (
  SELECT b.SK_ID_CURR, a.SK_ID_CURR IS NULL AS added,
         unnest(['bureau_credit_count', 'bureau_credit_active_count', 'bureau_credit_days_enddate_mean',
                 'bureau_amt_credit_sum', 'bureau_amt_credit_sum_overdue']) AS feature,
         unnest([a.bureau_credit_count::DOUBLE, a.bureau_credit_active_count, a.bureau_credit_days_enddate_mean,
                 a.bureau_amt_credit_sum, a.bureau_amt_credit_sum_overdue]) AS old_value,
         unnest([b.bureau_credit_count::DOUBLE, b.bureau_credit_active_count, b.bureau_credit_days_enddate_mean,
                 b.bureau_amt_credit_sum, b.bureau_amt_credit_sum_overdue]) AS new_value
  FROM b LEFT JOIN a ON a.SK_ID_CURR = b.SK_ID_CURR
)
SELECT SK_ID_CURR, feature, old_value, new_value, added FROM pairs
WHERE old_value IS DISTINCT FROM new_value
  AND coalesce(abs(old_value - new_value) > 1e-9 * greatest(abs(old_value), abs(new_value)), true)
"""

APPLICATION_HISTORY_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM (
    SELECT SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY,
           AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_EMPLOYED, NAME_INCOME_TYPE, ORGANIZATION_TYPE, updated_at
    FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, NULL, NAME_CONTRACT_TYPE, CODE_GENDER, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY,
           AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_EMPLOYED, NAME_INCOME_TYPE, ORGANIZATION_TYPE, updated_at
    FROM application_test)
), times AS (
  SELECT SK_ID_CURR, updated_at, lead(updated_at) OVER (PARTITION BY SK_ID_CURR ORDER BY updated_at) AS valid_to
  FROM (SELECT DISTINCT SK_ID_CURR, updated_at FROM rows)
)
SELECT r.SK_ID_CURR, r.AMT_INCOME_TOTAL, r.AMT_CREDIT, r.AMT_ANNUITY, r.DAYS_BIRTH, r.DAYS_EMPLOYED,
       r.updated_at AT TIME ZONE 'UTC' AS valid_from, t.valid_to AT TIME ZONE 'UTC' AS valid_to,
       t.valid_to IS NULL AS is_current
FROM rows r JOIN times t ON t.SK_ID_CURR IS NOT DISTINCT FROM r.SK_ID_CURR AND t.updated_at = r.updated_at
"""


STALE_AFTER_DAYS = 365


def feature_freshness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age of the newest application features known at each scoring request, per day and endpoint.

    Each request naming an applicant is joined as of its arrival time to the
    application revisions; the age is the time since that revision. Requests
    naming the hot applicant are spread over time buckets by the as-of join.
    """
    requests = read_table(spark, source_dir, "prediction_requests").where(F.col(KEY).isNotNull()).select(
        "request_id", "endpoint", KEY, "received_at"
    )
    revisions = application_feature_rows(spark, source_dir).select(KEY, "updated_at",
                                                                   F.col("updated_at").alias("known_at"))
    joined = asof_join(requests, revisions, key=KEY, spine_time="received_at", feature_time="updated_at",
                       feature_cols=["known_at"], matched_col="found")
    age_days = (F.unix_micros("received_at") - F.unix_micros("known_at")) / F.lit(86_400e6)
    return joined.withColumn("age_days", age_days).groupBy(
        utc_date(F.col("received_at")).alias("day"), "endpoint"
    ).agg(
        F.count(F.lit(1)).alias("named_requests"),
        F.count_if(F.col("found")).alias("found"),
        F.avg("age_days").alias("mean_age_days"),
        F.max("age_days").alias("max_age_days"),
        F.avg(F.when(F.col("found"), F.when(F.col("age_days") > STALE_AFTER_DAYS, 1.0).otherwise(0.0)))
        .alias("stale_share"),
    )


FEATURE_FRESHNESS_REPORT_SQL = """
WITH f AS (
  SELECT SK_ID_CURR, updated_at FROM application_train
  UNION ALL SELECT SK_ID_CURR, updated_at FROM application_test
),
j AS (
  SELECT r.endpoint, r.received_at, f.updated_at
  FROM (SELECT * FROM prediction_requests WHERE SK_ID_CURR IS NOT NULL) r
  ASOF LEFT JOIN f ON r.SK_ID_CURR = f.SK_ID_CURR AND r.received_at >= f.updated_at
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, endpoint, count(*) AS named_requests,
       count(updated_at) AS found,
       avg((epoch_us(received_at) - epoch_us(updated_at)) / 86400e6) AS mean_age_days,
       max((epoch_us(received_at) - epoch_us(updated_at)) / 86400e6) AS max_age_days,
       avg(CASE WHEN updated_at IS NULL THEN NULL
                WHEN (epoch_us(received_at) - epoch_us(updated_at)) / 86400e6 > 365 THEN 1.0 ELSE 0.0 END) AS stale_share
FROM j GROUP BY 1, 2
"""

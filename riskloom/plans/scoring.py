"""Scoring jobs: validate requests, score them with an aliased model, log the results.

The alias is resolved once per run and the version's parameters (about 10k
numbers) are shipped to executors with the scoring UDF; request rows never
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.time import utc, utc_date
from riskloom.model.network import Network, logit, logits, sigmoid
from riskloom.model.registry import ModelRegistry
from riskloom.operators.features import fill_missing
from riskloom.operators.latest import latest_per_key
from riskloom.operators.logs import encode_message
from riskloom.operators.requests import (
    parse_requests,
    rejected_requests,
    request_outcomes,
    validate_items,
    validate_requests,
)
from riskloom.plans.features import BUREAU_FEATURES_SQL as BUREAU_FEATURES_SQL_REF
from riskloom.plans.features import ONLINE_SNAPSHOT_SQL as ONLINE_SNAPSHOT_SQL_REF
from riskloom.plans.features import application_feature_rows, bureau_rollup, online_store
from riskloom.plans.modeling import PROD, SHADOW, aliased_network, given_registry, network_sql, train_credit_model
from riskloom.plans.recipe import APPLICATION_FEATURES, AS_OF, BUREAU_FEATURES, KEY, MODEL_FEATURES, MODEL_NAME
from riskloom.sources import snapshots, storage
from riskloom.sources.tables import read_table

def requests_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scoring requests."""
    return read_table(spark, source_dir, "prediction_requests")


def validated_requests(spark: SparkSession, source_dir: str, keep=("request_id",)) -> DataFrame:
    return validate_requests(requests_table(spark, source_dir), MODEL_FEATURES, keep=keep)


def request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse and validate every request body into typed feature vectors; rejects are recorded.

    The validated rows are checkpointed once (lineage cut, stored in the shared
    checkpoint folder) and feed both the rejects table and the result.
    """
    validated = storage.checkpointed(validated_requests(spark, source_dir))
    write_rejects(validated, storage.fresh_dir(spark, source_dir, "request_rejects"))
    return validated


def write_rejects(validated: DataFrame, path: str) -> None:
    """Append rejected requests (request_id, reason) to the rejects table."""
    rejected_requests(validated).write.mode("append").parquet(path)


def feature_columns(features_col: str = "features") -> list:
    return [F.col(features_col)[i].alias(f) for i, f in enumerate(MODEL_FEATURES)]


def scored_items(validated: DataFrame, net: Network, version: int, keep=("request_id", "received_at")) -> DataFrame:
    """Items of valid requests with their features, probability under ``net`` and the version."""
    items = validated.where(F.col("request_valid")).select(*keep, "position", *feature_columns())
    return items.withColumn("probability", sigmoid(logit(net))).withColumn(
        "model_version", F.lit(int(version)).cast("long")
    )


def log_messages_for(scored: DataFrame) -> DataFrame:
    """One JSON log message per scored request (entries in position order, shared timestamp)."""
    return encode_message(
        scored, group_col="request_id", position_col="position", features=MODEL_FEATURES,
        probability_col="probability", model_name=F.lit(MODEL_NAME), timestamp=F.col("received_at"),
    )


def append_new_rows(rows: DataFrame, path: str, keys) -> None:
    """Append rows whose key is not yet in the table at ``path`` (reruns and replays add nothing)."""
    spark = rows.sparkSession
    if storage.exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*keys), list(keys), "left_anti")
    rows.write.mode("append").parquet(path)


def serve_requests(validated: DataFrame, net: Network, version: int, out_dir: str, batch_id: int = 0) -> DataFrame:
    """Score one batch of valid requests: write rejects, scored items and one log message per scored request.

    Every table keeps the batch in a folder of its own, so a replayed batch
    replaces its earlier output and nothing written before is read. The messages
    are encoded from the written items, so the network runs once per item.
    Returns the batch's scored items as stored.
    """
    def land(rows: DataFrame, name: str) -> DataFrame:
        path = f"{out_dir}/{name}/batch_id={int(batch_id)}"
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    land(rejected_requests(validated), "rejects")
    scored = land(scored_items(validated, net, version), "scored")
    land(log_messages_for(scored), "messages")
    return scored


def serve_prediction_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The serving job in batch form: validate, score valid requests with prod, log each scored request."""
    version, net = aliased_network(spark, source_dir, PROD)
    validated = storage.checkpointed(validated_requests(spark, source_dir, keep=("request_id", "received_at")))
    scored = serve_requests(validated, net, version, storage.fresh_dir(spark, source_dir, "serving"))
    return scored.select("request_id", "position", "model_version", "probability")


def log_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON log message per scored request."""
    version, net = aliased_network(spark, source_dir, PROD)
    validated = validated_requests(spark, source_dir, keep=("request_id", "received_at"))
    return log_messages_for(scored_items(validated, net, version))


def shadow_score_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid item scored by prod and shadow, and their difference in one pass."""
    _, prod = aliased_network(spark, source_dir, PROD)
    _, shadow = aliased_network(spark, source_dir, SHADOW)
    items = validated_requests(spark, source_dir).where(F.col("request_valid")).select(
        "request_id", "position", *feature_columns()
    )
    both = items.withColumn("__logits", logits([prod, shadow])).select(
        "request_id", "position", sigmoid(F.col("__logits")[0]).alias("prod_probability"),
        sigmoid(F.col("__logits")[1]).alias("shadow_probability"),
    )
    return both.withColumn("diff", F.col("shadow_probability") - F.col("prod_probability"))


def request_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily requests per endpoint and validation outcome, with counts of bad fields."""
    keep = ("request_id", "received_at", "endpoint")
    parsed = parse_requests(requests_table(spark, source_dir), keep=keep)
    validated = validate_items(parsed, MODEL_FEATURES, keep=("request_id",))
    outcomes = request_outcomes(parsed, validated, keep=keep).withColumn("day", utc_date(F.col("received_at")))
    group = ["day", "endpoint", "outcome"]
    counts = outcomes.groupBy(*group).agg(F.count(F.lit(1)).alias("requests"), F.sum("items").alias("items"))
    bad_fields = validated.where(F.col("bad_fields").isNotNull()).select(
        "request_id", F.explode("bad_fields").alias("field")
    ).where("field != '*'")  # '*' marks an item that is no object
    bad = (
        outcomes.select("request_id", *group).join(bad_fields, "request_id")
        .groupBy(*group, "field").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("field", "n"))).alias("bad_field_counts"))
    )
    return counts.join(bad, group, "left").select(
        *group, "requests", "items",
        F.coalesce("bad_field_counts", F.create_map().cast("map<string,bigint>")).alias("bad_field_counts"),
    )


def distinct_applicants_daily_approx(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Requests, named requests and approximate distinct applicants per day and endpoint (HyperLogLog++)."""
    req = requests_table(spark, source_dir)
    return req.groupBy(utc_date(F.col("received_at")).alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(KEY).alias("named"),
        F.approx_count_distinct(KEY, rsd).alias("applicants_approx"),
    )


def score_features(rows: DataFrame, net: Network) -> DataFrame:
    return rows.withColumn("logit", logit(net)).withColumn("probability", sigmoid(F.col("logit")))


def application_test_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each test applicant's newest row joined to its bureau rollup, missing values set to 0."""
    test = read_table(spark, source_dir, "application_test")
    newest = latest_per_key(test, key=KEY, time_col="updated_at", value_cols=APPLICATION_FEATURES)
    bureau = bureau_rollup(read_table(spark, source_dir, "bureau"))
    joined = newest.join(bureau, KEY, "left").select(KEY, *MODEL_FEATURES)
    return fill_missing(joined, MODEL_FEATURES, 0.0)


def score_application_test(spark: SparkSession, source_dir: str, registry: ModelRegistry | None = None) -> DataFrame:
    """Score every test applicant with prod and replace that version's predictions table.

    ``prod`` is resolved in ``registry``, or else in the input tables.
    """
    version, net = aliased_network(spark, source_dir, PROD, registry)
    scored = score_features(application_test_features(spark, source_dir), net).select(
        KEY, F.lit(MODEL_NAME).alias("model_name"), F.lit(int(version)).cast("long").alias("model_version"),
        "logit", "probability",
    )
    path = f"{storage.workspace(spark, source_dir)}/predictions/model_version={int(version)}"
    return snapshots.replace_versioned(scored, path).select(
        KEY, "model_name", F.lit(int(version)).cast("long").alias("model_version"), "logit", "probability"
    )


def score_reasons(rows: DataFrame, net: Network) -> DataFrame:
    """What each feature adds to a row's logit: ``feature``, ``value``, ``contribution`` and ``reason_rank``.

    A contribution is the logit less the one with that feature at the model's
    mean. All logits of a row come from one pass; each row gives one row per
    feature, ranked from the one that raises the risk most.
    """
    def at_mean(i: int) -> Network:
        scale = net.scale.copy()
        scale[i] = float("inf")  # any value is then standardized to 0
        return net.with_scaler(net.mean, scale)

    features = net.feature_order
    scored = rows.withColumn("__logits", logits([net, *map(at_mean, range(len(features)))]))
    reasons = F.array(*[
        F.struct((F.col("__logits")[i + 1] - F.col("__logits")[0]).alias("lowers"), F.lit(i).alias("position"),
                 F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for i, f in enumerate(features)])
    ranked = scored.select(*rows.columns, F.posexplode(F.array_sort(reasons)).alias("__place", "__reason"))
    others = [c for c in rows.columns if c not in features]
    return ranked.select(*others, "__reason.feature", "__reason.value", (-F.col("__reason.lowers")).alias("contribution"),
                         (F.col("__place") + 1).alias("reason_rank"))


def explain_application_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reasons behind every test applicant's score under the production model, ten rows each."""
    _, net = aliased_network(spark, source_dir, PROD)
    return score_reasons(application_test_features(spark, source_dir), net)


def retrain_and_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a new version on fresh features, put it into production and score all test applicants with it.

    The registry starts as a copy of the given one, which stays as it is.
    """
    registry = ModelRegistry(spark, storage.fresh_dir(spark, source_dir, "registry"))
    registry.copy_from(*given_registry(spark, source_dir))
    train_credit_model(spark, source_dir, registry=registry)
    return score_application_test(spark, source_dir, registry)


def score_requests_from_online_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score requests naming an applicant with the online store's features instead of the caller's.

    Each distinct applicant is scored once; requests get their applicant's score by
    a join, so a hot applicant costs one UDF row.
    """
    version, net = aliased_network(spark, source_dir, PROD)
    store = online_store(spark, storage.fresh_dir(spark, source_dir, "online_store"))
    store.materialize(application_feature_rows(spark, source_dir), utc(AS_OF))
    requests = requests_table(spark, source_dir).where(F.col(KEY).isNotNull()).select("request_id", KEY)
    wanted = requests.select(KEY).distinct()
    apps = store.current().select(KEY, *APPLICATION_FEATURES).join(wanted, KEY, "left_semi")
    bureau = bureau_rollup(read_table(spark, source_dir, "bureau")).select(KEY, *BUREAU_FEATURES)
    feats = fill_missing(apps.join(bureau, KEY, "left"), MODEL_FEATURES, 0.0)
    per_key = score_features(feats, net).select(KEY, "probability")
    return requests.join(per_key, KEY, "inner").select("request_id", KEY, "probability")


# --- reference SQL (DuckDB, input tables as views; timestamps as naive UTC) --------------

_NUMERIC_TEXT_SQL = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _good(f: str) -> str:
    t = f"json_type(item, '$.\"{f}\"')"
    return (
        f"coalesce({t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR "
        f"({t} = 'VARCHAR' AND regexp_full_match(json_extract_string(item, '$.\"{f}\"'), '{_NUMERIC_TEXT_SQL}')), false)"
    )


def _value(f: str) -> str:
    return f"TRY_CAST(trim(json_extract_string(item, '$.\"{f}\"')) AS DOUBLE)"


REQUEST_VALIDATION_SQL = f"""
WITH r AS (
  SELECT request_id, endpoint, body, received_at, json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN json_type(body) END AS kind
  FROM prediction_requests
),
b AS (
  SELECT *, CASE WHEN NOT ok THEN 'unparseable'
                 WHEN endpoint = '/predict/batch' AND kind <> 'ARRAY' THEN 'wrong_shape'
                 WHEN endpoint <> '/predict/batch' AND kind <> 'OBJECT' THEN 'wrong_shape' END AS body_reason
  FROM r
),
i AS (
  SELECT request_id, received_at, CAST(p - 1 AS INTEGER) AS position,
         CAST(json_extract(body, '$[*]') AS JSON[])[p] AS item
  FROM b, range(1, CAST(json_array_length(body) AS BIGINT) + 1) t(p)
  WHERE body_reason IS NULL AND endpoint = '/predict/batch'
  UNION ALL
  SELECT request_id, received_at, 0, CAST(body AS JSON) FROM b WHERE body_reason IS NULL AND endpoint <> '/predict/batch'
),
c AS (
  SELECT request_id, received_at, position, json_type(item) = 'OBJECT' AS is_obj,
         list_sort(list_filter([{", ".join(f"CASE WHEN NOT {_good(f)} THEN '{f}' END" for f in MODEL_FEATURES)}],
                               lambda x: x IS NOT NULL)) AS bad,
         [{", ".join(_value(f) for f in MODEL_FEATURES)}] AS vals
  FROM i
),
items AS (
  SELECT request_id, received_at, position, is_obj AND len(bad) = 0 AS item_valid,
         CASE WHEN is_obj THEN bad ELSE ['*'] END AS bad_fields,
         CASE WHEN is_obj AND len(bad) = 0 THEN vals END AS features,
         CASE WHEN NOT is_obj THEN 'not_object' WHEN len(bad) > 0 THEN 'bad_fields' END AS reason
  FROM c
),
v AS (SELECT request_id, bool_and(item_valid) AS all_ok FROM items GROUP BY request_id)
SELECT items.request_id, position, item_valid, bad_fields, features, coalesce(v.all_ok, false) AS request_valid, reason
FROM items JOIN v USING (request_id)
UNION ALL
SELECT request_id, NULL, false, NULL, NULL, false, body_reason FROM b WHERE body_reason IS NOT NULL
"""

_VALID_ITEMS = f"""
SELECT request_id, position, {", ".join(f"features[{i + 1}] AS {f}" for i, f in enumerate(MODEL_FEATURES))}
FROM ({REQUEST_VALIDATION_SQL}) WHERE request_valid
"""

_PROD = """version = (
  SELECT arg_max(version, (assigned_at, version)) FROM model_aliases
  WHERE model_name = 'credit_default_mlp' AND alias = '{alias}')"""

SERVE_PREDICTION_REQUESTS_SQL = (
    "SELECT request_id, position, version AS model_version, probability FROM ("
    + network_sql(_VALID_ITEMS, _PROD.format(alias="prod")) + ")"
)

SHADOW_SCORE_COMPARISON_SQL = f"""
WITH p AS ({network_sql(_VALID_ITEMS, _PROD.format(alias="prod"))}),
s AS ({network_sql(_VALID_ITEMS, _PROD.format(alias="shadow"))})
SELECT p.request_id, p.position, p.probability AS prod_probability, s.probability AS shadow_probability,
       s.probability - p.probability AS diff
FROM p JOIN s ON s.request_id = p.request_id AND s.position = p.position
"""

_TEST_FEATURES = f"""
WITH t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY updated_at DESC,
      AMT_INCOME_TOTAL DESC NULLS LAST, AMT_CREDIT DESC NULLS LAST, AMT_ANNUITY DESC NULLS LAST,
      DAYS_BIRTH DESC NULLS LAST, DAYS_EMPLOYED DESC NULLS LAST) AS rn
    FROM application_test WHERE SK_ID_CURR IS NOT NULL) WHERE rn = 1
), b AS ({BUREAU_FEATURES_SQL_REF})
SELECT t.SK_ID_CURR, {", ".join(f"coalesce(t.{f}, 0) AS {f}" for f in APPLICATION_FEATURES)},
       {", ".join(f"coalesce(b.{f}, 0) AS {f}" for f in BUREAU_FEATURES)}
FROM t LEFT JOIN b ON b.SK_ID_CURR = t.SK_ID_CURR
"""

SCORE_APPLICATION_TEST_SQL = (
    "SELECT SK_ID_CURR, 'credit_default_mlp' AS model_name, version AS model_version, logit, probability FROM ("
    + network_sql(_TEST_FEATURES, _PROD.format(alias="prod")) + ")"
)



def store_scores_sql(snapshot: str) -> str:
    """Requests whose applicant is in the online store as ``snapshot`` gives it, scored with its features."""
    rows = f"""
WITH s AS ({snapshot}), b AS ({BUREAU_FEATURES_SQL_REF})
SELECT r.request_id, r.SK_ID_CURR, r.received_at, s.updated_at AS features_updated_at,
       {", ".join(f"coalesce(s.{f}, 0) AS {f}" for f in APPLICATION_FEATURES)},
       {", ".join(f"coalesce(b.{f}, 0) AS {f}" for f in BUREAU_FEATURES)}
FROM prediction_requests r JOIN s ON s.SK_ID_CURR = r.SK_ID_CURR LEFT JOIN b ON b.SK_ID_CURR = r.SK_ID_CURR
"""
    return "SELECT *, version AS model_version FROM (" + network_sql(rows, _PROD.format(alias="prod")) + ")"


SCORE_REQUESTS_FROM_ONLINE_FEATURES_SQL = (
    "SELECT request_id, SK_ID_CURR, probability FROM (" + store_scores_sql(ONLINE_SNAPSHOT_SQL_REF) + ")")

REQUEST_REJECT_SUMMARY_SQL = f"""
WITH v AS ({REQUEST_VALIDATION_SQL}),
r AS (
  SELECT request_id, endpoint, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN NOT json_valid(body) THEN 0
              WHEN endpoint = '/predict/batch' AND json_type(body) = 'ARRAY' THEN json_array_length(body)
              WHEN endpoint <> '/predict/batch' AND json_type(body) = 'OBJECT' THEN 1 ELSE 0 END AS n_items
  FROM prediction_requests
),
o AS (
  SELECT r.request_id, r.endpoint, r.day, r.n_items,
         coalesce(max(v.reason) FILTER (WHERE v.position IS NULL),
                  CASE WHEN bool_or(NOT v.item_valid) THEN 'bad_items' END, 'valid') AS outcome
  FROM r LEFT JOIN v USING (request_id) GROUP BY ALL
),
c AS (SELECT day, endpoint, outcome, count(*) AS requests, sum(n_items) AS items FROM o GROUP BY ALL),
b AS (
  SELECT day, endpoint, outcome, field, count(*) AS n
  FROM o JOIN (SELECT request_id, unnest(bad_fields) AS field FROM v WHERE bad_fields IS NOT NULL) USING (request_id)
  GROUP BY ALL
),
m AS (SELECT day, endpoint, outcome, map_from_entries(list((field, n))) AS bad_field_counts FROM b GROUP BY ALL)
SELECT c.day, c.endpoint, c.outcome, c.requests, CAST(c.items AS BIGINT) AS items,
       coalesce(m.bad_field_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS bad_field_counts
FROM c LEFT JOIN m USING (day, endpoint, outcome)
"""

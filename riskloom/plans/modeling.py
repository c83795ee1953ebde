"""Model jobs: split, scaler, training, scoring of the training rows, evaluation, drift.

The training rows are those of :func:`riskloom.plans.features.build_training_set`.
Registered versions come from the ``model_registry`` and ``model_aliases`` tables
next to the inputs; a newly trained model is registered in this library's own
registry under the shared workspace.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.time import utc_date
from riskloom.model import registry as R
from riskloom.model.network import Network, init_network, log_loss_term, logit, logits, sigmoid
from riskloom.model.pipeline import CreditRiskModel
from riskloom.model.training import Adam, fit_scaler, loss_and_gradient, scaler_frame, train_full_batch
from riskloom.operators.features import feature_vector
from riskloom.operators.ranking import (
    bucketize,
    descending_deciles,
    exact_auc,
    nearest_rank_values,
    quantile_edges,
    with_bucket,
)
from riskloom.operators.split import stratified_split as split_rows
from riskloom.plans.features import TRAINING_SET_SQL as _TRAINING_SET_SQL
from riskloom.plans.features import build_training_set
from riskloom.plans.logs import LOG_FLATTEN_SQL as LOG_FLATTEN_SQL_REF
from riskloom.plans.logs import log_flatten
from riskloom.plans.recipe import KEY, LABEL, MODEL_FEATURES, MODEL_NAME
from riskloom.sources import snapshots, storage
from riskloom.sources.tables import read_table

PROD = "prod"
SHADOW = "shadow"


def given_registry(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "model_registry"), read_table(spark, source_dir, "model_aliases")


def registered_network(spark: SparkSession, source_dir: str, version: int):
    reg, _ = given_registry(spark, source_dir)
    return R.load_network(reg, MODEL_NAME, version)


def aliased_network(spark: SparkSession, source_dir: str, alias: str = PROD, registry: R.ModelRegistry | None = None):
    """Resolve an alias once and load the version it names, from ``registry`` or else the input tables."""
    reg, aliases = (registry.registry(), registry.aliases()) if registry else given_registry(spark, source_dir)
    version = R.resolve_version(aliases, MODEL_NAME, alias)
    return version, R.load_network(reg, MODEL_NAME, version)


def resolve_model_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each alias with the version its latest assignment names and the registry entry it points to."""
    reg, aliases = given_registry(spark, source_dir)
    return R.resolve_aliases(aliases, reg)


# --- statistics of the training rows -------------------------------------------------

def scaler_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-feature mean and population deviation of the training rows (zero deviation -> 1)."""
    return scaler_frame(build_training_set(spark, source_dir), MODEL_FEATURES)


def standardize_features(spark: SparkSession, source_dir: str, version: int = 2) -> DataFrame:
    """The standardized vector of each training row under a registered version's scaler."""
    net = registered_network(spark, source_dir, version)
    rows = build_training_set(spark, source_dir)
    rows = rows.select(KEY, LABEL, feature_vector(net.feature_order).alias("x"))
    z = F.array(*[(F.col("x")[i].cast("double") - F.lit(float(m))) / F.lit(float(s))
                  for i, (m, s) in enumerate(zip(net.mean, net.scale))])
    return rows.select(KEY, LABEL, z.alias("z"))


def training_feature_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each training feature (bounded sketches)."""
    rows = build_training_set(spark, source_dir)
    aggs = [F.percentile_approx(F.col(f).cast("double"), [0.01, 0.5, 0.99], accuracy).alias(f"q{i}")
            for i, f in enumerate(MODEL_FEATURES)]
    stacked = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"), F.col(f"q{i}")[0].alias("p01"),
                 F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p99"))
        for i, f in enumerate(MODEL_FEATURES)
    ])
    return rows.agg(*aggs).select(F.inline(stacked))


# --- scoring the training rows -----------------------------------------------------------

def mlp_logits(spark: SparkSession, source_dir: str, version: int = 3) -> DataFrame:
    """Logit and probability of each training row under a registered version's fixed weights."""
    net = registered_network(spark, source_dir, version)
    rows = build_training_set(spark, source_dir)
    scored = rows.select(KEY, LABEL, logit(net).alias("logit"))
    return scored.withColumn("probability", sigmoid(F.col("logit")))


def prod_scored_training_rows(spark: SparkSession, source_dir: str) -> tuple[int, DataFrame]:
    version, net = aliased_network(spark, source_dir, PROD)
    rows = build_training_set(spark, source_dir)
    scored = rows.select(LABEL, logit(net).alias("logit")).withColumn("probability", sigmoid(F.col("logit")))
    return version, scored


def evaluate_model_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC and mean log loss of every registered version on the training rows.

    All versions are scored in one pass over the rows, then stacked by version.
    """
    reg, _ = given_registry(spark, source_dir)
    nets = {v: R.load_network(reg, MODEL_NAME, v) for v in R.versions(reg, MODEL_NAME)}
    rows = build_training_set(spark, source_dir)
    wide = rows.select(LABEL, logits(list(nets.values())).alias("z"))
    stacked = storage.checkpointed(wide.select(  # scored once, read by both metrics
        LABEL, F.inline(F.array(*[F.struct(F.lit(v).cast("long").alias("version"), F.col("z")[i].alias("z"))
                                  for i, v in enumerate(nets)]))
    ).withColumn("p", sigmoid(F.col("z"))))
    auc = exact_auc(stacked, "p", LABEL, group="version")
    loss = stacked.groupBy("version").agg(F.avg(log_loss_term(F.col("z"), F.col(LABEL).cast("double"))).alias("log_loss"))
    return auc.join(loss, "version").select("version", "rows", "positives", "auc", "log_loss")


def binned_auc(scored: DataFrame, score: str, label: str, max_bins: int = 1000) -> DataFrame:
    """ROC AUC from at most ``max_bins`` quantile bins of the score (ties within a bin count half).

    The scores are read twice (edges, then bins), so they are checkpointed once.
    """
    scored = storage.checkpointed(scored.select(score, label))
    edges = quantile_edges(scored, score, None, max_bins)
    per_bin = with_bucket(scored, score, None, edges, "bin").groupBy("bin").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    # per_bin has at most max_bins rows, so one ordered window over it is bounded.
    below = F.coalesce(F.sum("neg").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    terms = per_bin.withColumn("__t", F.col("pos") * (below + F.col("neg") / 2.0))
    agg = terms.agg(F.sum("__t").alias("num"), F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                    F.count(F.lit(1)).alias("bins"))
    return agg.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P").cast("double") * F.col("N")))
        .alias("auc_approx"),
        F.col("bins").cast("int").alias("bins"),
    )


def roc_auc_binned_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate ROC AUC of the prod model on the training rows from at most 1000 score bins."""
    version, scored = prod_scored_training_rows(spark, source_dir)
    return binned_auc(scored, "probability", LABEL).select(F.lit(version).cast("long").alias("version"), "*")


def score_decile_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lift table of the prod model: ten equal-size score deciles, highest scores first."""
    _, scored = prod_scored_training_rows(spark, source_dir)
    scored = storage.checkpointed(scored)  # scored once, read by the overall rate and the deciles
    overall = scored.agg(F.avg(F.when(F.col(LABEL) == 1, 1.0).otherwise(0.0))).first()[0]
    tiles = descending_deciles(scored, "probability", LABEL)
    rate = F.col("positives") / F.col("rows")
    return tiles.select(
        F.col("tile").alias("decile"), "rows", "positives",
        (F.col("score_sum") / F.col("rows")).alias("mean_probability"),
        rate.alias("positive_rate"),
        (rate / F.lit(overall) if overall else F.lit(None).cast("double")).alias("lift"),
    )


def calibration_by_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted versus observed default rate in ten fixed probability bins."""
    _, scored = prod_scored_training_rows(spark, source_dir)
    b = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.when(F.col(LABEL) == 1, 1.0).otherwise(0.0)).alias("observed_rate"),
    )


# --- split and training ----------------------------------------------------------------------

def split_training_rows(spark: SparkSession, source_dir: str, seed: int = 42, fraction: float = 0.2) -> DataFrame:
    """Write the training rows with their split membership and return the table as read back."""
    rows = build_training_set(spark, source_dir)
    path = f"{storage.workspace(spark, source_dir)}/training_split"
    return snapshots.replace_versioned(split_rows(rows, LABEL, fraction, seed), path)


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded 80/20 split with exact per-class quotas; rows per split and class."""
    return split_training_rows(spark, source_dir).groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))


def own_registry(spark: SparkSession, source_dir: str) -> R.ModelRegistry:
    """The registry that training writes to unless it is given another."""
    return R.ModelRegistry(spark, f"{storage.workspace(spark, source_dir)}/registry")


def check_saved_model(path: str, net: Network) -> None:
    """Raise unless the model saved at ``path`` has exactly the parameters of ``net``."""
    if CreditRiskModel.load(path).network.to_record() != net.to_record():
        raise RuntimeError(f"the model saved at {path} differs from the trained one")


def save_network(spark: SparkSession, source_dir: str, net: Network, registry: R.ModelRegistry) -> tuple[int, str]:
    """Save the model under a new run, check the saved copy and register it: (version, run id)."""
    run_id = uuid.uuid4().hex
    model_path = f"{storage.workspace(spark, source_dir)}/models/{run_id}"
    CreditRiskModel(net).write().overwrite().save(model_path)
    check_saved_model(model_path, net)
    return registry.register(MODEL_NAME, net, run_id=run_id), run_id


def train_credit_model(spark: SparkSession, source_dir: str, epochs: int = 10, seed: int = 42,
                       registry: R.ModelRegistry | None = None) -> DataFrame:
    """Train the network end to end and return the per-epoch history.

    Training set -> stratified split (persisted) -> scaler on the train split ->
    ``epochs`` full-batch Adam steps (train loss before each step, validation AUC
    after it) -> saved model (reloaded and checked) -> new registry version with
    the ``prod`` alias pointing at it and the last validation AUC recorded.
    """
    split = split_training_rows(spark, source_dir, seed)
    train = split.where(F.col("split") == "train").select(*MODEL_FEATURES, LABEL).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    val = split.where(F.col("split") == "validation").select(*MODEL_FEATURES, LABEL).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    mean, scale = fit_scaler(train, MODEL_FEATURES)
    net0 = init_network(MODEL_FEATURES, seed=seed).with_scaler(mean, scale)
    per_epoch = []
    net, losses = train_full_batch(train, net0, MODEL_FEATURES, LABEL, steps=epochs,
                                   after_step=lambda step, n: per_epoch.append(n))
    train.unpersist()
    # Validation never feeds back into training, so every epoch's network is scored
    # in one pass over the validation rows and one grouped exact-AUC job.
    scored = val.select(LABEL, F.posexplode(logits(per_epoch)).alias("before", "z")).select(
        LABEL, (F.col("before") + 1).alias("epoch"), sigmoid(F.col("z")).alias("p"))
    aucs = {r["epoch"]: r["auc"] for r in exact_auc(scored, "p", LABEL, group="epoch").collect()}
    val_aucs = [aucs.get(e + 1) for e in range(epochs)]
    val.unpersist()

    reg = registry or own_registry(spark, source_dir)
    version, run_id = save_network(spark, source_dir, net, reg)
    reg.set_alias(MODEL_NAME, PROD, version)
    spark.createDataFrame(
        [(MODEL_NAME, version, run_id, "val_auc", val_aucs[-1])],
        "model_name string, version long, run_id string, metric string, value double",
    ).write.mode("append").parquet(f"{reg.path}/metrics")
    history = [(e + 1, float(losses[e]), val_aucs[e]) for e in range(epochs)]
    return spark.createDataFrame(history, "epoch int, train_loss double, val_auc double")


def warm_start_training(spark: SparkSession, source_dir: str, version: int = 4, steps: int = 3) -> DataFrame:
    """Three full-batch Adam steps from a registered version's weights and scaler; loss per step.

    Row ``steps + 1`` holds the loss after the last update.
    """
    net = registered_network(spark, source_dir, version)
    rows = build_training_set(spark, source_dir).select(*MODEL_FEATURES, LABEL).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    net, losses = train_full_batch(rows, net, MODEL_FEATURES, LABEL, steps=steps, optimizer=Adam())
    final_loss, _, _ = loss_and_gradient(rows, net, MODEL_FEATURES, LABEL)
    rows.unpersist()
    out = [(i + 1, float(v)) for i, v in enumerate(losses)] + [(steps + 1, float(final_loss))]
    return spark.createDataFrame(out, "step int, train_loss double")


# --- drift ------------------------------------------------------------------------------------

PSI_FLOOR = 0.0001


def _stack_features(df: DataFrame, features, extra=()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*extra, F.inline(pairs))


def population_stability(reference: DataFrame, serving: DataFrame, features, period: str) -> DataFrame:
    """PSI of each feature per ``period`` of ``serving`` against deciles of ``reference``.

    Edges are the reference's nearest-rank 10th..90th percentiles (duplicates merge
    bins); bin i holds values above edge i-1 and at or below edge i. Zero shares
    become 0.0001. Output: period, feature, psi, serving_rows.
    """
    ref_long = _stack_features(reference, features).where(F.col("value").isNotNull() & ~F.isnan("value"))
    edges_rows = nearest_rank_values(ref_long, "value", "feature", [10, 20, 30, 40, 50, 60, 70, 80, 90]).collect()
    edges: dict = {f: [] for f in features}
    for r in edges_rows:  # at most 9 rows per feature
        edges[r["feature"]].append(r["value"])
    edges = {f: sorted(set(v)) for f, v in edges.items()}
    bin_expr = None
    for f, e in edges.items():
        branch = bucketize(F.col("value"), e)
        bin_expr = F.when(F.col("feature") == f, branch) if bin_expr is None else bin_expr.when(F.col("feature") == f, branch)
    n_bins = F.create_map(*[x for f, e in edges.items() for x in (F.lit(f), F.lit(len(e) + 1))])

    ref_bins = ref_long.groupBy("feature", bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    ref_share = ref_bins.withColumn("r", F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).drop("n")

    srv_long = _stack_features(serving, features, extra=[period]).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    srv_bins = srv_long.groupBy(period, "feature", bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    totals = srv_bins.groupBy(period, "feature").agg(F.sum("n").alias("serving_rows"))
    grid = totals.withColumn("bin", F.explode(F.sequence(F.lit(0), n_bins[F.col("feature")] - 1)))
    # Reference shares: at most features x 10 rows, bounded.
    full = grid.join(srv_bins, [period, "feature", "bin"], "left").join(F.broadcast(ref_share), ["feature", "bin"], "left")
    s = F.greatest(F.coalesce(F.col("n") / F.col("serving_rows"), F.lit(0.0)), F.lit(0.0))
    s = F.when(s == 0, F.lit(PSI_FLOOR)).otherwise(s)
    r = F.when(F.coalesce(F.col("r"), F.lit(0.0)) == 0, F.lit(PSI_FLOOR)).otherwise(F.col("r"))
    return full.groupBy(period, "feature").agg(
        F.sum((s - r) * F.log(s / r)).alias("psi"), F.first("serving_rows").alias("serving_rows")
    )


def feature_drift_psi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily PSI of each logged input feature against the training rows."""
    reference = build_training_set(spark, source_dir)
    serving = log_flatten(spark, source_dir).withColumn("day", utc_date(F.col("event_time")))
    return population_stability(reference, serving, MODEL_FEATURES, "day").select("day", "feature", "psi", "serving_rows")



# --- reference SQL (DuckDB, input tables as views; timestamps as naive UTC) --------------


_X = "[" + ", ".join(f"CAST(CAST({f} AS FLOAT) AS DOUBLE)" for f in MODEL_FEATURES) + "]"


def network_sql(rows_sql: str, version_filter: str, x_expr: str = _X) -> str:
    """Rows of ``rows_sql`` with ``version``, ``logit`` and ``probability`` of each matching registry version."""
    return f"""
WITH rows AS ({rows_sql}),
m AS (SELECT DISTINCT ON (model_name, version) * FROM model_registry
      WHERE model_name = '{MODEL_NAME}' AND ({version_filter})),
z AS (
  SELECT rows.*, m.version, m.w1, m.b1, m.w2, m.b2, m.w3, m.b3,
         list_transform(range(10), lambda i: ({x_expr}[i + 1] - m.scaler_mean[i + 1]) / m.scaler_scale[i + 1]) AS z
  FROM rows, m
),
h1 AS (
  SELECT * EXCLUDE (z, w1, b1),
         list_transform(range(128), lambda j:
           greatest(list_dot_product(list_slice(w1, j * 10 + 1, j * 10 + 10), z) + b1[j + 1], 0.0)) AS h1
  FROM z
),
h2 AS (
  SELECT * EXCLUDE (h1, w2, b2),
         list_transform(range(64), lambda j:
           greatest(list_dot_product(list_slice(w2, j * 128 + 1, j * 128 + 128), h1) + b2[j + 1], 0.0)) AS h2
  FROM h1
),
scored AS (
  SELECT * EXCLUDE (h2, w3, b3), list_dot_product(h2, w3) + b3[1] AS logit FROM h2
)
SELECT * EXCLUDE (logit), logit, 1.0 / (1.0 + exp(-logit)) AS probability FROM scored
"""


_PROD_VERSION = """version = (
  SELECT arg_max(version, (assigned_at, version)) FROM model_aliases
  WHERE model_name = 'credit_default_mlp' AND alias = 'prod')"""

SCALER_FIT_SQL = "WITH t AS (" + _TRAINING_SET_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{f}' AS feature, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"CASE WHEN stddev_pop(CAST({f} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({f} AS DOUBLE)) END AS scale FROM t"
    for i, f in enumerate(MODEL_FEATURES)
)

STANDARDIZE_FEATURES_SQL = f"""
WITH t AS ({_TRAINING_SET_SQL}),
m AS (SELECT DISTINCT ON (version) * FROM model_registry WHERE model_name = '{MODEL_NAME}' AND version = 2)
SELECT t.SK_ID_CURR, t.TARGET,
       list_transform(range(10), lambda i: ({_X}[i + 1] - m.scaler_mean[i + 1]) / m.scaler_scale[i + 1]) AS z
FROM t, m
"""

MLP_LOGITS_SQL = (
    "SELECT SK_ID_CURR, TARGET, logit, probability FROM ("
    + network_sql(_TRAINING_SET_SQL, "version = 3")
    + ")"
)

_PROD_SCORED = network_sql(_TRAINING_SET_SQL, _PROD_VERSION)

EVALUATE_MODEL_VERSIONS_SQL = f"""
WITH s AS ({network_sql(_TRAINING_SET_SQL, "true")}),
r AS (
  SELECT version, TARGET, logit, probability,
         rank() OVER (PARTITION BY version ORDER BY probability)
           + (count(*) OVER (PARTITION BY version, probability) - 1) / 2.0 AS mid_rank
  FROM s
),
a AS (
  SELECT version, count(*) AS rows, count(*) FILTER (WHERE TARGET = 1) AS positives,
         count(*) FILTER (WHERE TARGET <> 1) AS negatives,
         sum(mid_rank) FILTER (WHERE TARGET = 1) AS rank_sum,
         avg(greatest(logit, 0) - logit * TARGET + ln(1 + exp(-abs(logit)))) AS log_loss
  FROM r GROUP BY version
)
SELECT version, rows, positives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc,
       log_loss
FROM a
"""

CALIBRATION_BY_BIN_SQL = f"""
WITH s AS ({_PROD_SCORED})
SELECT CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
       avg(probability) AS mean_probability, avg(CASE WHEN TARGET = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM s GROUP BY 1
"""

SCORE_DECILE_LIFT_SQL = f"""
WITH s AS ({_PROD_SCORED}),
p AS (
  SELECT probability, TARGET, row_number() OVER (ORDER BY probability DESC, TARGET) AS i, count(*) OVER () AS n
  FROM s
),
d AS (
  SELECT CAST(floor(10 * (i - 1) / n) + 1 AS INTEGER) AS decile, count(*) AS rows,
         count(*) FILTER (WHERE TARGET = 1) AS positives, avg(probability) AS mean_probability
  FROM p GROUP BY 1
),
o AS (SELECT avg(CASE WHEN TARGET = 1 THEN 1.0 ELSE 0.0 END) AS rate FROM s)
SELECT decile, rows, positives, mean_probability, positives / rows AS positive_rate,
       CASE WHEN o.rate > 0 THEN (positives / rows) / o.rate END AS lift
FROM d, o
"""

STRATIFIED_SPLIT_SQL = f"""
WITH t AS ({_TRAINING_SET_SQL}),
c AS (SELECT TARGET, count(*) AS n FROM t GROUP BY TARGET),
q AS (
  SELECT TARGET, n, CAST(floor(round(0.2 * n, 9)) AS BIGINT) AS base,
         round(0.2 * n, 9) - floor(round(0.2 * n, 9)) AS frac,
         CAST(ceil(round(0.2 * sum(n) OVER (), 9)) AS BIGINT) - sum(CAST(floor(round(0.2 * n, 9)) AS BIGINT)) OVER ()
           AS rest
  FROM c
),
v AS (
  SELECT TARGET, n, base + CASE WHEN row_number() OVER (ORDER BY frac DESC, TARGET) <= rest THEN 1 ELSE 0 END AS val
  FROM q
)
SELECT * FROM (
  SELECT 'validation' AS split, TARGET, val AS rows FROM v
  UNION ALL
  SELECT 'train', TARGET, n - val FROM v
) WHERE rows > 0
"""

RESOLVE_MODEL_ALIAS_SQL = """
WITH a AS (
  SELECT model_name, alias, arg_max(version, (assigned_at, version)) AS version,
         max(assigned_at) AS assigned_at
  FROM model_aliases GROUP BY model_name, alias
),
r AS (SELECT DISTINCT ON (model_name, version) model_name, version, created_at, run_id FROM model_registry)
SELECT a.model_name, a.alias, a.version, a.assigned_at AT TIME ZONE 'UTC' AS assigned_at,
       r.created_at AT TIME ZONE 'UTC' AS created_at, r.run_id, r.version IS NOT NULL AS registered
FROM a LEFT JOIN r ON r.model_name = a.model_name AND r.version = a.version
"""

_STACK = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM t" for f in MODEL_FEATURES
)

FEATURE_DRIFT_PSI_SQL = f"""
WITH t AS ({_TRAINING_SET_SQL}),
ref AS (SELECT * FROM ({_STACK}) WHERE value IS NOT NULL AND NOT isnan(value)),
ranked AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY feature) AS n
  FROM ref
),
edges AS (
  SELECT feature, list_sort(list_distinct(list(value))) AS edges
  FROM ranked, range(10, 100, 10) p(pct)
  WHERE rn = CAST(ceil(pct * n / 100.0) AS BIGINT)
  GROUP BY feature
),
ref_share AS (
  SELECT r.feature, len(list_filter(e.edges, lambda x: x < r.value)) AS bin,
         count(*) / any_value(r.n) AS r
  FROM ranked r JOIN edges e USING (feature) GROUP BY 1, 2
),
f AS ({LOG_FLATTEN_SQL_REF}),
srv AS (
  SELECT * FROM (
    {" UNION ALL ".join(f"SELECT CAST(event_time AS DATE) AS day, '{x}' AS feature, {x} AS value FROM f" for x in MODEL_FEATURES)}
  ) WHERE value IS NOT NULL AND NOT isnan(value)
),
srv_bins AS (
  SELECT s.day, s.feature, len(list_filter(e.edges, lambda x: x < s.value)) AS bin, count(*) AS n
  FROM srv s JOIN edges e USING (feature) GROUP BY 1, 2, 3
),
totals AS (SELECT day, feature, sum(n) AS serving_rows FROM srv_bins GROUP BY 1, 2),
grid AS (
  SELECT t.day, t.feature, t.serving_rows, b.bin
  FROM totals t JOIN edges e USING (feature), range(0, len(e.edges) + 1) b(bin)
),
shares AS (
  SELECT g.day, g.feature, g.serving_rows,
         CASE WHEN coalesce(sb.n, 0) = 0 THEN 0.0001 ELSE sb.n / g.serving_rows END AS s,
         CASE WHEN coalesce(rs.r, 0) = 0 THEN 0.0001 ELSE rs.r END AS r
  FROM grid g
  LEFT JOIN srv_bins sb ON sb.day = g.day AND sb.feature = g.feature AND sb.bin = g.bin
  LEFT JOIN ref_share rs ON rs.feature = g.feature AND rs.bin = g.bin
)
SELECT day, feature, sum((s - r) * ln(s / r)) AS psi, any_value(serving_rows) AS serving_rows
FROM shares GROUP BY day, feature
"""

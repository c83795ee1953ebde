"""Job-level properties: idempotent sinks, snapshots, schema checks, saved models, plan shapes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.plans import features, logs, modeling, scoring
from riskloom.plans.recipe import MODEL_FEATURES
from riskloom.sources import snapshots, storage
from riskloom.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_ingest_rerun_adds_nothing(spark, sf0001):
    table = logs.log_table(spark, storage.fresh_dir(spark, sf0001, "test_logs"))
    messages = read_table(spark, sf0001, "log_messages")
    logs.ingest_messages(table, messages)
    first = table.read().count()
    rejects = table.read_rejects().count()
    logs.ingest_messages(table, messages)
    assert table.read().count() == first
    assert table.read_rejects().count() == rejects
    assert table.read().select("msg_id", "position").distinct().count() == first


def test_empty_batch_writes_no_files(spark, sf0001):
    path = storage.fresh_dir(spark, sf0001, "test_empty")
    table = logs.log_table(spark, path)
    logs.ingest_messages(table, read_table(spark, sf0001, "log_messages").limit(0))
    assert not storage.exists(spark, path)


def test_snapshots_read_as_of_and_skip_incomplete(spark, sf0001):
    path = storage.fresh_dir(spark, sf0001, "test_snapshots")
    df = spark.range(3)
    snapshots.write_snapshot(df, path, snapshot_id=1)
    snapshots.write_snapshot(df.where("id > 0"), path, snapshot_id=3)
    # an incomplete snapshot: data without a commit marker
    df.write.parquet(f"{path}/snapshot_id=2/data")
    assert snapshots.read_as_of(spark, path, 2)[0] == 1
    assert snapshots.read_as_of(spark, path, 5)[1].count() == 2
    with pytest.raises(FileNotFoundError):
        snapshots.read_as_of(spark, path, 0)


def test_schema_checked_write_accepts_only_exact_schema(spark, sf0001):
    got = {r["candidate"]: (r["accepted"], r["problems"]) for r in
           features.schema_checked_feature_write(spark, sf0001).collect()}
    assert got["cast"] == (True, [])
    assert got["raw"] == (False, ["type:AMT_ANNUITY", "type:AMT_CREDIT", "type:AMT_INCOME_TOTAL"])
    assert got["no_annuity"] == (False, ["missing:AMT_ANNUITY"])
    assert got["extra"] == (False, ["extra:updated_at"])


def test_incremental_materialization_equals_full_and_rerun_is_noop(spark, sf0001):
    from riskloom.functions.time import utc

    store = features.online_store(spark, storage.fresh_dir(spark, sf0001, "test_store"))
    rows = features.application_feature_rows(spark, sf0001)
    store.materialize(rows, utc("2017-07-01 00:00:00"))
    second = store.materialize(rows, utc("2018-01-01 00:00:00"))
    assert store.materialize(rows, utc("2018-01-01 00:00:00")) == second
    full = features.materialize_online_features(spark, sf0001)
    inc = store.current().select(*full.columns)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_training_lowers_loss_and_registers_prod(spark, sf0001):
    history = modeling.train_credit_model(spark, sf0001).orderBy("epoch").collect()
    assert [r["epoch"] for r in history] == list(range(1, 11))
    losses = [r["train_loss"] for r in history]
    assert all(np.isfinite(v) and v > 0 for v in losses) and losses[-1] < losses[0]
    assert all(r["val_auc"] is None or 0.0 <= r["val_auc"] <= 1.0 for r in history)
    from riskloom.model import registry as R

    reg = R.ModelRegistry(spark, f"{storage.workspace(spark, sf0001)}/registry")
    version = R.resolve_version(reg.aliases(), "credit_default_mlp", "prod")
    assert version == max(R.versions(reg.registry(), "credit_default_mlp"))


def test_warm_start_reports_four_falling_losses(spark, sf0001):
    out = [r["train_loss"] for r in modeling.warm_start_training(spark, sf0001).orderBy("step").collect()]
    assert len(out) == 4 and out[-1] < out[0]


def test_binned_auc_close_to_exact(spark, sf0001):
    approx = modeling.roc_auc_binned_approx(spark, sf0001).first()
    exact = modeling.evaluate_model_versions(spark, sf0001).where(F.col("version") == approx["version"]).first()
    assert approx["bins"] <= 1000
    assert abs(approx["auc_approx"] - exact["auc"]) <= 0.005


def test_quantile_sketches_within_rank_bounds(spark, sf0001):
    rows = features.build_training_set(spark, sf0001)
    n = rows.count()
    for r in modeling.training_feature_quantiles_approx(spark, sf0001).collect():
        values = sorted(x[0] for x in rows.select(F.col(r["feature"]).cast("double")).collect())
        for q, v in ((0.01, r["p01"]), (0.5, r["p50"]), (0.99, r["p99"])):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert v in values
            assert lo - 1 <= (q + 0.001) * n and hi + 1 >= (q - 0.001) * n


def test_as_of_plans_have_no_cartesian_or_nested_loop_join(spark, sf0001):
    for df in (features.point_in_time_join(spark, sf0001), features.point_in_time_training_set(spark, sf0001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scoring_uses_arrow_batches_not_row_udfs(spark, sf0001):
    version, net = modeling.aliased_network(spark, sf0001, modeling.PROD)
    for df in (modeling.mlp_logits(spark, sf0001),
               scoring.scored_items(scoring.validated_requests(spark, sf0001, ("request_id", "received_at")),
                                    net, version)):
        plan = _plan(df)
        assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    from riskloom.functions.time import ts_literal

    bureau = read_table(spark, sf0001, "bureau").where(F.col("reported_at") < ts_literal("2017-07-01 00:00:00"))
    plan = bureau.select("SK_ID_CURR", "AMT_CREDIT_SUM")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(reported_at), LessThan(reported_at" in plan
    assert "ReadSchema: struct<SK_ID_CURR:bigint,AMT_CREDIT_SUM:double,reported_at:timestamp>" in plan


def test_online_store_deltas_merge_replay_and_compact(spark, sf0001):
    from riskloom.functions.time import utc

    store = features.online_store(spark, storage.fresh_dir(spark, sf0001, "test_deltas"))
    rows = features.application_feature_rows(spark, sf0001)
    early = rows.where(F.col("updated_at") <= F.lit(utc("2017-01-01 00:00:00")))
    late = rows.where(F.col("updated_at") > F.lit(utc("2017-01-01 00:00:00")))
    store.write_delta(late, 0)
    store.write_delta(early, 1)
    store.write_delta(early, 1)  # a replayed batch
    full = store._latest(rows).select(*store.current().columns)
    assert store.current().exceptAll(full).count() == 0 and full.exceptAll(store.current()).count() == 0
    assert store.compact() is not None and store.compact() is None
    assert store.current().exceptAll(full).count() == 0

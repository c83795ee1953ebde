"""Operators on small hand-built inputs, including NULLs, repeats and ties."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.time import parse_utc_text
from riskloom.model.network import Network, forward, loss_and_grad_sums, logit, sigmoid
from riskloom.operators.asof import asof_join, asof_rollup
from riskloom.operators.counters import dedup_samples, range_rate, with_deltas
from riskloom.operators.features import fill_missing, rollup_per_key
from riskloom.operators.latest import latest_per_key, upsert_latest
from riskloom.operators.logs import date_partitions, decode_messages, encode_message, flatten_entries
from riskloom.operators.requests import validate_requests

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def since0(value: dt.datetime) -> float:
    """Seconds after the test epoch of a collected timestamp (naive values are UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return (value - ts(0)).total_seconds()


# --- rollups and fill ----------------------------------------------------------------------------

def test_rollup_counts_exact_active_and_null_rules(spark):
    rows = [
        (7, 1, "Active", -100.0, 1000.0, 0.0),
        (7, 2, "active", None, 500.0, 20.0),
        (7, None, None, 300.0, None, 0.0),
        (8, 3, "Closed", None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "k long, SK_ID_BUREAU long, CREDIT_ACTIVE string, DAYS_CREDIT_ENDDATE double, "
              "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_OVERDUE double")
    out = {r["k"]: r for r in rollup_per_key(df, "k").collect()}
    assert tuple(out[7][1:]) == (2, 1, 100.0, 1500.0, 20.0)
    assert tuple(out[8][1:]) == (1, 0, None, None, None)
    filled = fill_missing(rollup_per_key(df, "k"), ["bureau_credit_days_enddate_mean", "bureau_amt_credit_sum",
                                                    "bureau_amt_credit_sum_overdue"])
    assert tuple(filled.where("k = 8").first()[1:]) == (1, 0, 0.0, 0.0, 0.0)


def test_union_by_name_pads_missing_columns(spark):
    a = spark.createDataFrame([(1, 2)], "k long, a long")
    b = spark.createDataFrame([(3, 1)], "b long, k long")
    got = sorted(a.unionByName(b, allowMissingColumns=True).collect(), key=lambda r: (r["a"] is None))
    assert [tuple(r) for r in got] == [(1, 2, None), (1, None, 3)]


# --- as-of join ------------------------------------------------------------------------------------

@pytest.mark.parametrize("bucket_seconds", [7 * 86400, 6, 1])
def test_asof_join_takes_whole_newest_row_inclusive(spark, bucket_seconds):
    feats = spark.createDataFrame(
        [(1, ts(10), 1.0), (1, ts(20), None), (1, ts(30), 3.0), (None, ts(0), 9.0)], "k long, t timestamp, v double")
    spine = spark.createDataFrame(
        [(0, 1, ts(5)), (1, 1, ts(10)), (2, 1, ts(25)), (3, 1, ts(25)), (4, 1, ts(30)), (5, None, ts(40)),
         (6, 2, ts(40)), (7, 1, None)],
        "id long, k long, t timestamp")
    out = asof_join(spine, feats, key="k", spine_time="t", feature_time="t", feature_cols=["v"],
                    matched_col="matched", bucket_seconds=bucket_seconds)
    got = {r["id"]: (r["v"], r["matched"]) for r in out.collect()}
    assert out.count() == spine.count()
    assert got == {0: (None, False), 1: (1.0, True), 2: (None, True), 3: (None, True), 4: (3.0, True),
                   5: (None, False), 6: (None, False), 7: (None, False)}


def test_asof_join_never_reads_the_future(spark):
    rng = np.random.default_rng(3)
    feats = [(int(k), ts(float(t)), float(t)) for k, t in zip(rng.integers(0, 5, 300), rng.integers(0, 1000, 300))]
    spine = [(i, int(k), ts(float(t))) for i, (k, t) in enumerate(zip(rng.integers(0, 6, 200), rng.integers(0, 1000, 200)))]
    fdf = spark.createDataFrame(feats, "k long, t timestamp, ft double")
    sdf = spark.createDataFrame(spine, "id long, k long, t timestamp")
    out = asof_join(sdf, fdf, key="k", spine_time="t", feature_time="t", feature_cols=["ft"], bucket_seconds=50)
    for r in out.collect():
        s_t = since0(r["t"])
        best = max((f[2] for f in feats if f[0] == r["k"] and f[2] <= s_t), default=None)
        assert r["ft"] == best


def test_asof_rollup_counts_only_past_events(spark):
    events = spark.createDataFrame([(1, ts(t), float(t)) for t in (1, 2, 3, 10, 20)] + [(2, ts(5), 7.0)],
                                   "k long, t timestamp, x double")
    spine = spark.createDataFrame([(1, ts(0)), (1, ts(3)), (1, ts(15)), (2, ts(5)), (3, ts(5))], "k long, t timestamp")
    out = asof_rollup(spine, events, key="k", spine_time="t", event_time="t",
                      measures={"n": F.lit(1.0), "s": F.col("x")}, bucket_seconds=4)
    got = sorted((r["k"], since0(r["t"]), r["n"], r["s"]) for r in out.collect())
    assert got == [(1, 0.0, 0.0, 0.0), (1, 3.0, 3.0, 6.0), (1, 15.0, 4.0, 16.0), (2, 5.0, 1.0, 7.0), (3, 5.0, 0.0, 0.0)]


# --- newest row per key --------------------------------------------------------------------------

def test_upsert_latest_newest_wins_and_rerun_is_stable(spark):
    snap = spark.createDataFrame([("a", ts(10), 1.0), ("b", ts(10), 2.0)], "k string, t timestamp, v double")
    new = spark.createDataFrame([("a", ts(20), 3.0), ("c", ts(15), 4.0), ("b", ts(5), 9.0)], "k string, t timestamp, v double")
    once = upsert_latest(snap, new, key="k", time_col="t", value_cols=["v"])
    twice = upsert_latest(once, new, key="k", time_col="t", value_cols=["v"])
    expect = {("a", 3.0), ("b", 2.0), ("c", 4.0)}
    assert {(r["k"], r["v"]) for r in once.collect()} == expect
    assert {(r["k"], r["v"]) for r in twice.collect()} == expect


def test_latest_per_key_respects_bounds(spark):
    rows = spark.createDataFrame([("a", ts(1), 1.0), ("a", ts(5), 2.0), ("a", ts(9), 3.0)], "k string, t timestamp, v double")
    got = latest_per_key(rows, key="k", time_col="t", value_cols=["v"], start=F.lit(ts(1)), end=F.lit(ts(5))).first()
    assert got["v"] == 2.0


# --- split ----------------------------------------------------------------------------------------


# --- scaler, AUC, ranks, deciles -------------------------------------------------------------------


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y != 1]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


# --- network --------------------------------------------------------------------------------------

def _tiny_network() -> Network:
    return Network(["a", "b"], np.zeros(2), np.ones(2), np.eye(2), np.zeros(2), np.eye(2), np.zeros(2),
                   np.array([2.0, 3.0]), np.array([-1.0]))


def test_network_logit_and_probability(spark):
    net = _tiny_network()
    df = spark.createDataFrame([(1.0, -2.0)], "a double, b double")
    row = df.select(logit(net).alias("z")).withColumn("p", sigmoid(F.col("z"))).first()
    assert row["z"] == pytest.approx(1.0) and row["p"] == pytest.approx(0.731059, abs=1e-6)
    sat = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,)], "z double").select(sigmoid(F.col("z")).alias("p"))
    assert [r["p"] for r in sat.collect()] == [0.0, 0.5, 1.0]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    from riskloom.model.network import init_network

    net = init_network([f"f{i}" for i in range(3)], seed=1, hidden=(5, 4))
    x = rng.normal(size=(20, 3)).astype(np.float32)
    y = (rng.random(20) < 0.5).astype(float)
    _, grad = loss_and_grad_sums(net, x, y)
    flat = net.flat()
    eps = 1e-6
    for i in rng.choice(flat.size, 15, replace=False):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        num = (loss_and_grad_sums(net.with_flat(up), x, y)[0] - loss_and_grad_sums(net.with_flat(down), x, y)[0]) / (2 * eps)
        assert grad[i] == pytest.approx(num, rel=1e-4, abs=1e-6)


def test_numpy_and_spark_forward_agree(spark):
    from riskloom.model.network import init_network

    net = init_network(["a", "b", "c"], seed=4)
    rows = [(1.5, -2.0, 3.25), (0.0, 0.0, 0.0), (1e6, -1e6, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = [r["z"] for r in df.select(logit(net).alias("z")).collect()]
    assert np.allclose(got, forward(net, np.array(rows)))


def test_several_networks_score_in_one_python_pass(spark):
    from riskloom.model.network import init_network, logits

    nets = [init_network(["a", "b", "c"], seed=5), init_network(["c", "a"], seed=6)]
    df = spark.createDataFrame([(1.5, -2.0, 3.25), (0.0, None, 0.5)], "a double, b double, c double")
    for row in df.select(logits(nets).alias("z"), *[logit(net).alias(f"z{i}") for i, net in enumerate(nets)]).collect():
        assert row["z"] == pytest.approx([row["z0"], row["z1"]])


def test_reasons_of_a_score_take_one_python_pass(spark):
    from riskloom.plans.scoring import score_reasons

    reasons = score_reasons(spark.createDataFrame([(7, 1.0, 2.0)], "k long, a double, b double"), _tiny_network())
    assert reasons._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    got = [(r["k"], r["feature"], r["value"], r["contribution"], r["reason_rank"]) for r in reasons.collect()]
    assert got == [(7, "b", 2.0, 6.0, 1), (7, "a", 1.0, 2.0, 2)]


class _Scored(Exception):
    """The validation rows as every epoch's network scored them."""


def test_epochs_are_validated_in_one_python_pass(spark, monkeypatch):
    from riskloom.plans import modeling

    rows = spark.range(40).select(
        *[(F.col("id") * (i + 1) % 7).cast("double").alias(f) for i, f in enumerate(modeling.MODEL_FEATURES)],
        (F.col("id") % 2).cast("int").alias(modeling.LABEL),
        F.when(F.col("id") % 4 == 0, "validation").otherwise("train").alias("split"))

    def auc(scored, *_, **__):
        raise _Scored(scored)

    monkeypatch.setattr(modeling, "split_training_rows", lambda *_: rows)
    monkeypatch.setattr(modeling, "exact_auc", auc)
    with pytest.raises(_Scored) as found:
        modeling.train_credit_model(spark, "", epochs=2)
    scored = found.value.args[0]
    assert scored._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r["epoch"] for r in scored.collect()) == [1] * 10 + [2] * 10


# --- JSON logs and requests -------------------------------------------------------------------------

# Made-up message bodies for the test: valid, empty, junk and shape errors.
MESSAGES = [
    (1, '[{"timestamp": "2024-01-05T00:00:07", "inputs": {"a": 1}, "prediction_prob": 0.2, "model_name": "m"},'
        ' {"timestamp": "2024-01-05T00:00:07", "inputs": {"a": 2}, "prediction_prob": null, "model_name": "m"}]'),
    (2, "[]"),
    (3, "oops"),
    (4, '[{"timestamp": "t", "prediction_prob": 1, "model_name": "m"}]'),
    (5, '{"timestamp": "t", "inputs": {}, "prediction_prob": 1, "model_name": "m"}'),
    (6, '[{"timestamp": "2024-01-05T00:00:07.123456", "inputs": {"a": 1}'),
]


def test_log_decode_classifies_messages(spark):
    df = spark.createDataFrame(MESSAGES, "msg_id long, body string")
    got = {r["msg_id"]: (r["status"], r["entries"]) for r in decode_messages(df).collect()}
    assert got == {1: ("ok", 2), 2: ("ok", 0), 3: ("unparseable", None), 4: ("bad_entry", 1),
                   5: ("not_array", None), 6: ("unparseable", None)}
    flat = flatten_entries(decode_messages(df), ["a", "absent"]).orderBy("msg_id", "position").collect()
    assert [(r["msg_id"], r["position"], r["a"], r["absent"], r["prediction_prob"]) for r in flat] == [
        (1, 0, 1.0, None, 0.2), (1, 1, 2.0, None, None)]


def test_event_time_and_partitions_are_utc(spark):
    df = spark.createDataFrame([("2024-01-05T00:00:07",), ("2024-01-05T00:00:07.5",)], "t string")
    out = df.select(parse_utc_text(F.col("t")).alias("ts")).select("ts", *date_partitions(F.col("ts"))).collect()
    assert [(r["year"], r["month"], r["day"]) for r in out] == [("2024", "01", "05")] * 2
    assert out[1]["ts"] - out[0]["ts"] == dt.timedelta(microseconds=500000)


def test_encode_then_decode_round_trips(spark):
    items = spark.createDataFrame(
        [(1, 1, 2.5, 0.25, ts(3)), (1, 0, -1.0, 0.75, ts(3)), (2, 0, 1e7, 0.5, ts(9))],
        "request_id long, position int, a double, probability double, received_at timestamp")
    msgs = encode_message(items, group_col="request_id", position_col="position", features=["a"],
                          probability_col="probability", model_name=F.lit("m"), timestamp=F.col("received_at"))
    decoded = decode_messages(msgs.withColumnRenamed("message", "body").withColumnRenamed("request_id", "msg_id"))
    back = flatten_entries(decoded, ["a"]).orderBy("msg_id", "position").collect()
    assert [(r["msg_id"], r["position"], r["a"], r["prediction_prob"]) for r in back] == [
        (1, 0, -1.0, 0.75), (1, 1, 2.5, 0.25), (2, 0, 1e7, 0.5)]
    assert since0(back[0]["event_time"]) == 3.0


def test_request_validation_field_rules(spark):
    # Made-up request bodies for the test.
    reqs = [
        (1, "/predict", '{"a": "1.5", "b": 2}'),
        (2, "/predict", '{"a": "x", "b": 2}'),
        (3, "/predict", '{"a": null, "b": 2}'),
        (4, "/predict", '{"b": 2}'),
        (5, "/predict/batch", '[{"a": 1, "b": 2, "extra": "é"}, 7]'),
        (6, "/predict/batch", "[]"),
        (7, "/predict", "[1]"),
        (8, "/predict", '{"a": 1, "b'),
        (9, "/predict", '{"a": true, "b": 1}'),
    ]
    df = spark.createDataFrame(reqs, "request_id long, endpoint string, body string")
    got = {(r["request_id"], r["position"]): r for r in validate_requests(df, ["a", "b"]).collect()}
    assert got[(1, 0)]["item_valid"] and got[(1, 0)]["features"] == [1.5, 2.0]
    assert got[(2, 0)]["bad_fields"] == ["a"] and not got[(2, 0)]["request_valid"]
    assert got[(3, 0)]["bad_fields"] == ["a"] and got[(4, 0)]["bad_fields"] == ["a"]
    assert got[(5, 0)]["item_valid"] and got[(5, 1)]["bad_fields"] == ["*"] and not got[(5, 0)]["request_valid"]
    assert got[(5, 1)]["reason"] == "not_object"
    assert not any(k[0] == 6 for k in got)
    assert got[(7, None)]["reason"] == "wrong_shape" and got[(8, None)]["reason"] == "unparseable"
    assert got[(9, 0)]["bad_fields"] == ["a"]


# --- counters -------------------------------------------------------------------------------------

def test_counter_rate_handles_reset(spark):
    df = spark.createDataFrame([("i", ts(0), 0.0), ("i", ts(15), 30000.0), ("i", ts(30), 6000.0), ("i", ts(30), 10.0)],
                               "instance string, ts timestamp, value double")
    d = with_deltas(dedup_samples(df, ["instance"]), ["instance"])
    got = [r["rate"] for r in range_rate(d, ["instance"], 30).orderBy("ts").collect()]
    assert got[0] is None and got[1] == pytest.approx(2000.0) and got[2] == pytest.approx(400.0)


@pytest.mark.parametrize("bucket_seconds", [86400, 3, 1])
def test_next_time_crosses_buckets(spark, bucket_seconds):
    from riskloom.operators.asof import next_time

    rows = [("a", ts(1)), ("a", ts(1)), ("a", ts(2)), ("a", ts(9)), ("b", ts(5)), (None, ts(3)), ("a", None)]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = {(r["k"], since0(r["t"])): (None if r["n"] is None else since0(r["n"]))
           for r in next_time(df, key="k", time_col="t", out_col="n", bucket_seconds=bucket_seconds).collect()}
    assert got == {("a", 1.0): 2.0, ("a", 2.0): 9.0, ("a", 9.0): None, ("b", 5.0): None}


def test_asof_join_of_two_sources_equals_two_joins(spark):
    from riskloom.operators.asof import AsOfView, asof_join_views

    a = spark.createDataFrame([(1, ts(10), 1.0), (1, ts(30), 3.0), (2, ts(5), None)], "k long, t timestamp, x double")
    b = spark.createDataFrame([(1, ts(20), "p"), (1, ts(20), "q"), (2, ts(50), "r")], "k long, t timestamp, y string")
    spine = spark.createDataFrame([(0, 1, ts(15)), (1, 1, ts(25)), (2, 2, ts(6)), (3, 2, ts(60)), (4, 3, ts(1))],
                                  "id long, k long, t timestamp")
    both = asof_join_views(spine, [AsOfView(a, "t", ["x"], matched_col="ma"), AsOfView(b, "t", ["y"])],
                           key="k", spine_time="t", bucket_seconds=10)
    got = {r["id"]: (r["x"], r["ma"], r["y"]) for r in both.collect()}
    assert got == {0: (1.0, True, None), 1: (1.0, True, "q"), 2: (None, True, None), 3: (None, True, "r"),
                   4: (None, False, None)}

"""Monitoring, retraining, strict JSON and lazy scoring, each against plain Python or an exact property."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions import json as J
from riskloom.model import registry as R
from riskloom.model.network import forward, init_network
from riskloom.plans import logs, modeling, scoring
from riskloom.plans.recipe import KEY, MODEL_FEATURES, MODEL_NAME
from riskloom.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("body, valid", [
    ("[1] xyz", False), ("{} {}", False), ("", False), ("1,2", False), ("[1", False), (None, False),
    ('1,"end"] x', False), (" [1, 2] ", True), ('{"a": 1, "a": 2}', True), ("null", True), ("3", True),
])
def test_only_one_whole_json_value_parses(spark, body, valid):
    row = spark.createDataFrame([(body,)], "body string").select(
        J.parse(F.col("body")).isNotNull().alias("valid"), J.get(J.parse(F.col("body")), ["a"], "int").alias("a")).first()
    assert row.valid == valid
    assert row.a == (2 if body and '"a"' in body else None)


def test_only_malformed_messages_give_an_empty_log(spark, tmp_path):
    spark.createDataFrame([(1, None, "oops"), (2, None, "[1] x")], SCHEMAS["log_messages"]).write.parquet(
        str(tmp_path / "log_messages.parquet"))
    assert logs.prediction_log_sink(spark, str(tmp_path)).count() == 0
    assert {r.status for r in logs.log_decode(spark, str(tmp_path)).collect()} == {"unparseable"}


def test_scoring_a_lazy_input_starts_no_job(spark):
    net = init_network(MODEL_FEATURES)
    rows = spark.range(10).repartition(3).select(*[F.col("id").cast("double").alias(f) for f in MODEL_FEATURES])
    spark.sparkContext.setJobGroup("lazy", "lazy scoring")
    scoring.score_features(rows, net)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("lazy")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_retrained_model_scores_every_test_applicant(spark, sf0001):
    given, _ = modeling.given_registry(spark, sf0001)
    new = max(R.versions(given, MODEL_NAME)) + 1
    rows = scoring.retrain_and_score(spark, sf0001).collect()
    assert {r.model_version for r in rows} == {new}
    assert len(rows) == read_table(spark, sf0001, "application_test").select(KEY).distinct().count()
    assert all(0 <= r.probability <= 1 for r in rows)


def test_approximate_applicants_are_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    for r in read_table(spark, sf001, "prediction_requests").collect():
        exact[r.received_at.astimezone(dt.timezone.utc).date(), r.endpoint].add(r[KEY])
    rows = scoring.distinct_applicants_daily_approx(spark, sf001).collect()
    assert {(r.day, r.endpoint) for r in rows} == set(exact)
    for r in rows:
        count = len(exact[r.day, r.endpoint] - {None})
        assert abs(r.applicants_approx - count) <= max(1, 0.05 * count)


def test_score_reasons_equal_plain_numpy(spark, odd_dir):
    _, net = modeling.aliased_network(spark, odd_dir)
    reasons = defaultdict(dict)
    for r in scoring.explain_application_scores(spark, odd_dir).collect():
        reasons[r[KEY]][r.feature] = r
    rows = scoring.application_test_features(spark, odd_dir).collect()
    assert len(reasons) == len(rows) > 0
    for row in rows:
        x = np.array([[row[f] for f in net.feature_order]], dtype=float)
        found = reasons[row[KEY]]
        for i, f in enumerate(net.feature_order):
            without = x.copy()
            without[0, i] = net.mean[i]
            assert found[f].value == row[f]
            assert found[f].contribution == pytest.approx((forward(net, x) - forward(net, without))[0], abs=1e-5)
        by_rank = sorted(found.values(), key=lambda r: r.reason_rank)
        assert [r.reason_rank for r in by_rank] == list(range(1, 11))
        assert all(a.contribution >= b.contribution for a, b in zip(by_rank, by_rank[1:]))

"""Approximate statistics against brute force, and the behaviour models' own guarantees."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoppulse.operators import models, sketches
from shoppulse.plans import analytics


@pytest.fixture(params=["small_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def _read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_distinct_users_within_five_percent(spark, folder):
    clicks = _read(spark, folder, "web_clicks")
    est = {r.referrer: r.distinct_users for r in analytics.approx_distinct_users_by_referrer(spark, folder).collect()}
    exact = {r.referrer: r.n for r in clicks.groupBy("referrer").agg(F.count_distinct("username").alias("n")).collect()}
    assert set(est) == set(exact)
    for ref, n in exact.items():
        assert abs(est[ref] - n) <= 0.05 * n, (ref, est[ref], n)


def test_distinct_users_is_zero_for_anonymous_only_channel(spark):
    clicks = spark.createDataFrame([(None, "x"), (None, "x"), ("a", "y")], "username string, referrer string")
    got = {r.referrer: r.distinct_users for r in sketches.approx_distinct_users_by_referrer(clicks).collect()}
    assert got == {"x": 0.0, "y": 1.0}


def test_quantiles_are_present_amounts_within_rank_bounds(spark, folder):
    amounts = np.array(sorted(r.amount for r in _read(spark, folder, "web_payments").where("amount IS NOT NULL").collect()))
    row = analytics.approx_payment_amount_quantiles(spark, folder).first()
    n = len(amounts)
    assert row.n_amounts == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert v in set(amounts)
        lo, hi = np.searchsorted(amounts, v, "left"), np.searchsorted(amounts, v, "right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (q, v)


def test_heavy_hitters_respect_the_bounds(spark, folder):
    clicks = _read(spark, folder, "web_clicks").where("username IS NOT NULL")
    exact = {r.username: r["count"] for r in clicks.groupBy("username").count().collect()}
    total = sum(exact.values())
    got = {r.username: r.clicks for r in analytics.approx_heavy_hitter_users(spark, folder).collect()}
    for u, c in exact.items():
        if c >= 0.01 * total:
            assert u in got
        if c < 0.009 * total:
            assert u not in got
    for u, c in got.items():
        assert exact[u] - 0.001 * total <= c <= exact[u] + 0.001 * total


def test_kmeans_assigns_every_user_to_its_nearest_centre(spark, small_tables):
    clicks, orders, payments = (_read(spark, small_tables, n) for n in ("web_clicks", "web_orders", "web_payments"))
    seg = models.user_segments(clicks, orders, payments, k=3)
    rows = seg.collect()
    users = {r.username for r in clicks.union(clicks).select("username").where("username IS NOT NULL").collect()}
    assert users <= {r.username for r in rows}
    assert len(rows) == len({r.username for r in rows})
    assert {r.segment for r in rows} <= {0, 1, 2}
    again = {r.username: r.segment for r in models.user_segments(clicks, orders, payments, k=3).collect()}
    assert again == {r.username: r.segment for r in rows}
    assert all(r.distance >= 0 and not math.isnan(r.distance) for r in rows)
    centres, scored = models.fit_user_segments(clicks, orders, payments, k=3)
    c = np.array(centres)
    for r in scored.collect():
        d = ((c - np.array(r.features)) ** 2).sum(axis=1)
        assert d[r.segment] <= d.min() + 1e-9


def test_propensity_model_ranks_held_out_users(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = models.conversion_propensity(_read(spark, folder, "web_clicks"), _read(spark, folder, "web_orders"), holdout_percent=20)
    holdout = scored.where("holdout").withColumn("label", F.col("ordered").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="label").evaluate(holdout)
    assert holdout.count() > 50
    assert auc > 0.75
    assert scored.where("propensity < 0 OR propensity > 1").count() == 0


def test_propensity_job_scores_every_clicking_user(spark, small_tables):
    scored = analytics.conversion_propensity_model(spark, small_tables)
    clicking = _read(spark, small_tables, "web_clicks").where("username IS NOT NULL").select("username").distinct()
    assert scored.count() == clicking.count()
    assert scored.where("holdout").count() == 0

"""Approximate statistics against their error bounds, clusters against the k-means fixed point."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from armlytics.operators import approx, clustering, enrich, metrics, segments
from armlytics.sources.tables import read_inputs, read_table
from conftest import data_dir


@pytest.fixture(scope="module")
def fact(spark):
    i = read_inputs(spark, data_dir("sf0.01"))
    return enrich.enrich_orders(i.orders, i.assignments, i.merchants, i.consumers).cache()


def _rank_ok(values, estimate, q, slack=0.01):
    n = len(values)
    below = sum(v < estimate for v in values)
    at_or_below = sum(v <= estimate for v in values)
    return below <= (q + slack) * n and at_or_below >= (q - slack) * n


def test_quantiles_within_rank_error(fact):
    got = {r.is_target: r for r in approx.approx_ticket_quantiles_by_arm(fact).collect()}
    for arm in ("target", "control"):
        vals = [r[0] for r in fact.where((F.col("is_target") == arm) & F.col("order_total_amount").isNotNull())
                .select("order_total_amount").collect()]
        r = got[arm]
        assert r.n == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, est, q), (arm, q)


def test_tier_cuts_within_rank_error(fact):
    cm = metrics.customer_metrics(fact)
    r = approx.tier_cut_quantiles(cm).collect()[0]
    vals = [x[0] for x in cm.where(F.col("is_target").isin("target", "control") & F.col("avg_ticket").isNotNull())
            .select("avg_ticket").collect()]
    assert r.n_customers == len(vals)
    assert _rank_ok(vals, r.cut_low, 1 / 3) and _rank_ok(vals, r.cut_high, 2 / 3) and r.cut_low <= r.cut_high


def test_approx_distinct_within_bound(fact):
    exact = {r.is_target: r.n for r in fact.groupBy("is_target")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in approx.approx_distinct_customers_by_arm(fact).collect():
        e = exact[r.is_target]
        assert abs(r.approx_customers - e) <= (2 if e < 40 else 0.05 * e)


@pytest.mark.parametrize("blocks", [10_000, 200])
def test_bootstrap_close_to_welch_interval(fact, blocks):
    cm = metrics.customer_metrics(fact)
    r = approx.bootstrap_ticket_interval(cm, blocks=blocks).collect()[0]
    m = cm.where(F.col("avg_ticket").isNotNull()).groupBy("is_target").agg(
        F.count("avg_ticket").alias("n"), F.avg("avg_ticket").alias("m"), F.var_samp("avg_ticket").alias("v"))
    s = {x.is_target: x for x in m.collect()}
    t, c = s["target"], s["control"]
    assert r.diff == pytest.approx(t.m - c.m, rel=1e-12)
    h = 1.96 * math.sqrt(t.v / t.n + c.v / c.n)   # df is large here, so t* is close to 1.96
    assert abs(r.ci_low - (r.diff - h)) <= 0.15 * h and abs(r.ci_high - (r.diff + h)) <= 0.15 * h
    assert r.resamples == 1000


def test_clusters_are_a_kmeans_fixed_point(spark):
    orders = read_table(spark, data_dir("sf0.01"), "delivery_orders")
    out = clustering.customer_value_clusters(orders).toPandas()
    X = out[["recency_days", "frequency", "monetary"]].to_numpy(dtype=float)
    sd = X.std(axis=0)
    Z = np.where(sd > 0, (X - X.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    labels = out["cluster"].to_numpy()
    assert set(labels) <= {0, 1, 2, 3}
    centers = np.array([Z[labels == k].mean(axis=0) for k in sorted(set(labels))])
    d = ((Z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(Z)), np.searchsorted(sorted(set(labels)), labels)]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert list(centers[:, 2]) == sorted(centers[:, 2])   # numbered by ascending monetary


def test_bh_adjustment_matches_brute_force(spark):
    tests = spark.createDataFrame(
        [("a", "x", "1", 0.01), ("b", "x", "1", 0.04), ("c", "x", "1", 0.03), ("d", "x", "1", 0.04),
         ("e", "x", "1", None), ("f", "x", "1", 0.9)], "activity string, tier string, location string, p_value double")
    got = {r.activity: r.q_value for r in segments.segment_pvalues_adjusted(tests).collect()}
    ps = sorted([0.01, 0.04, 0.03, 0.04, 0.9])
    m = len(ps)
    q_sorted = [min(min(ps[j] * m / (j + 1) for j in range(i, m)), 1.0) for i in range(m)]
    by_p = {}
    for p, q in zip(ps, q_sorted):
        by_p.setdefault(p, q)
    assert got == {"a": by_p[0.01], "b": by_p[0.04], "c": by_p[0.03], "d": by_p[0.04], "f": by_p[0.9]}
    assert got["b"] == got["d"]

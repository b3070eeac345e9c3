"""A 12-order experiment with NULL amounts, NULL and unmatched keys and thin segments.

Expected values were computed by hand and with an independent literal
self-join; see the comments on each case.
"""

import pytest
from pyspark.sql import functions as F

from armlytics import schemas
from armlytics.operators import enrich, finance, inference, metrics, segments
from helpers import frame

ASSIGN = [("c1", "target"), ("c2", "target"), ("c3", "target"), ("c4", "control"), ("c5", "control"),
          ("c6", "control"), ("c7", "control"), ("c8", "target"), ("c10", "control")]
ACTIVE = [("c1", True), ("c2", True), ("c3", False), ("c4", True), ("c5", True), ("c6", None), ("c7", True),
          ("c8", True)]
STATES = [("m1", "SP"), ("m2", "RJ")]
ORDERS = [("o1", "c1", "m1", 30.0), ("o2", "c1", "m2", 70.0), ("o3", "c2", "m1", 20.0), ("o4", "c2", "m1", 39.99),
          ("o5", "c3", "m1", 40.0), ("o6", "c4", "m1", 10.0), ("o7", "c4", "m1", 25.0), ("o8", "c5", "m2", 100.0),
          ("o9", "c5", "m1", None), ("o10", "c6", "m9", 69.99), ("o11", "c9", "m1", 55.0), ("o12", None, "m1", 15.0)]


@pytest.fixture(scope="module")
def micro(spark):
    a = frame(spark, schemas.ASSIGNMENTS, [{"customer_id": c, "is_target": t} for c, t in ASSIGN])
    c = frame(spark, schemas.CONSUMERS, [{"customer_id": i, "active": v} for i, v in ACTIVE])
    m = frame(spark, schemas.MERCHANTS, [{"id": i, "merchant_state": s} for i, s in STATES])
    o = frame(spark, schemas.ORDERS, [{"order_id": i, "customer_id": cu, "merchant_id": me,
                                        "order_total_amount": am} for i, cu, me, am in ORDERS])
    fact = enrich.enrich_orders(o, a, m, c)
    return {"orders": o, "assignments": a, "fact": fact, "labels": segments.segment_labels(fact)}


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_fact_keeps_unmatched_rows(micro):
    r = one(micro["fact"].agg(
        F.count("*").alias("n"), F.count_if(F.col("is_target").isNull()).alias("no_arm"),
        F.count_if(F.col("merchant_state").isNull()).alias("no_state"),
        F.count_if(F.col("active").isNull()).alias("no_active")))
    assert (r.n, r.no_arm, r.no_state, r.no_active) == (12, 2, 1, 3)
    assert len(micro["fact"].columns) == 39


def test_tier_boundaries(micro):
    tiers = {r.order_id: r.tier for r in micro["labels"].collect()}
    assert tiers["o4"] == "bronze" and tiers["o9"] == "bronze"      # 39.99 and NULL
    assert tiers["o5"] == "silver" and tiers["o10"] == "silver"     # 40 and 69.99
    assert tiers["o2"] == "gold"                                     # 70
    counts = {r.tier: r["count"] for r in micro["labels"].groupBy("tier").count().collect()}
    assert counts == {"bronze": 7, "silver": 3, "gold": 2}


def test_customer_metrics_skip_null_amounts(micro):
    cm = metrics.customer_metrics(micro["fact"])
    assert cm.count() == 8
    c5 = one(cm.where(F.col("customer_id") == "c5"))
    assert (c5.n_orders, c5.total_spend, c5.avg_ticket) == (2, 100.0, 100.0)


def test_ticket_welch(micro):
    r = one(inference.ticket_welch_test(metrics.customer_metrics(micro["fact"])))
    assert (r.target_n, r.control_n) == (3, 3)
    assert r.target_mean == pytest.approx(39.998333, abs=1e-6)
    assert r.control_mean == pytest.approx(62.496667, abs=1e-6)
    assert r.t_stat == pytest.approx(-0.907534, abs=1e-6)
    assert r.df == pytest.approx(2.228762, abs=1e-6)
    assert r.p_value == pytest.approx(0.451335, abs=1e-6)


def test_conversion_and_ztest(micro):
    conv = {r.is_target: r for r in metrics.conversion_by_arm(micro["orders"], micro["assignments"]).collect()}
    assert (conv["target"].ordering_customers, conv["target"].total_customers) == (3, 4)
    assert (conv["control"].ordering_customers, conv["control"].total_customers) == (3, 5)
    z = one(metrics.conversion_ztest(micro["orders"], micro["assignments"]))
    assert z.z_stat == pytest.approx(0.474342, abs=1e-6)
    assert z.p_value == pytest.approx(0.635256, abs=1e-6)


def test_viability(micro):
    r = one(finance.campaign_viability(micro["fact"]))
    assert r.coupons == 5
    assert r.control_avg_ticket == pytest.approx(51.2475)
    assert r.revenue == pytest.approx(256.2375)
    assert r.cost == pytest.approx(50.0)
    assert r.profit == pytest.approx(51.2475)
    assert r.viable is True


def test_fanout_weights(micro):
    w = segments.join_segments_fanout(micro["labels"])
    # Four customers with two rows give 2^3 = 8 literal rows each; four single rows.
    assert one(w.agg(F.sum("weight").alias("s"))).s == 36


def test_fanout_kpis(micro):
    k = segments.segment_kpis(micro["labels"], "fanout")
    cell = one(k.where((F.col("activity") == "active") & (F.col("tier") == "bronze")
                       & (F.col("location") == "SP") & (F.col("is_target") == "target")))
    assert (cell.total_customers, cell.converted_customers) == (2, 10)
    assert cell.avg_ticket == pytest.approx(33.996)
    assert cell.conversion_rate == pytest.approx(500.0)
    orphan = one(k.where((F.col("activity") == "inactive") & F.col("tier").isNull()
                         & F.col("location").isNull() & F.col("is_target").isNull()))
    assert (orphan.total_customers, orphan.converted_customers, orphan.avg_ticket) == (0, 1, 15.0)
    assert orphan.conversion_rate is None


def test_fanout_welch(micro):
    t = segments.segment_welch_test(micro["labels"], "fanout")
    assert t.count() == 7
    testable = t.where(F.col("p_value").isNotNull()).collect()
    assert [(r.activity, r.tier, r.location) for r in testable] == [("active", "bronze", "SP")]
    r = testable[0]
    assert (r.target_n, r.control_n) == (10, 9)
    assert r.t_stat == pytest.approx(0.682985, abs=1e-6)
    assert r.df == pytest.approx(12.194407, abs=1e-6)
    assert r.p_value == pytest.approx(0.507385, abs=1e-6)


def test_order_grain_welch(micro):
    t = segments.segment_welch_test(micro["labels"], "order")
    assert t.count() == 5
    testable = t.where(F.col("p_value").isNotNull()).collect()
    assert [(r.activity, r.tier, r.location) for r in testable] == [("active", "bronze", "SP")]
    r = testable[0]
    assert (r.target_n, r.control_n) == (3, 2)
    assert r.t_stat == pytest.approx(1.320570, abs=1e-6)
    assert r.df == pytest.approx(2.156565, abs=1e-6)
    assert r.p_value == pytest.approx(0.309337, abs=1e-6)


def test_missing_arm_gives_null_n(micro):
    t = segments.segment_welch_test(micro["labels"], "order")
    # c3's order is the only (inactive, silver, SP) row, and it is in the target arm.
    r = one(t.where((F.col("activity") == "inactive") & (F.col("tier") == "silver") & (F.col("location") == "SP")))
    assert r.target_n == 1 and r.control_n is None and r.control_mean is None and r.p_value is None

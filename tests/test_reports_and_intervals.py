"""Report text, per-segment intervals and catalog round trips against direct computations."""

import math

import pytest
from pyspark.sql import functions as F

from armlytics.functions.formatting import currency_text, percent_text
from armlytics.functions.stats import student_t_quantile
from armlytics.plans import jobs, steps
from armlytics.sources.tables import read_table
from conftest import data_dir
from helpers import assert_same_rows


def test_report_text_matches_python_formatting(spark):
    base = data_dir("sf0.01")
    text = jobs.report_text_values(spark, base).collect()[0]
    conv = {r.is_target: r.conversion_rate for r in jobs.conversion_by_arm(spark, base).collect()}
    v = jobs.campaign_viability(spark, base).collect()[0]
    assert text.target_conversion == f"{conv['target']:.2%}"
    assert text.control_conversion == f"{conv['control']:.2%}"
    assert (text.revenue_text, text.cost_text, text.profit_text) == (
        f"R${v.revenue:.2f}", f"R${v.cost:.2f}", f"R${v.profit:.2f}")
    assert text.verdict == ("viable" if v.viable else "not viable")


@pytest.mark.parametrize("x", [1.005, 2.675, 0.125, -1234.5, 1234567.891, -0.001, 0.0, 1e-7])
def test_money_and_percent_rounding(spark, x):
    r = spark.createDataFrame([(x,)], "x double").select(currency_text("x"), percent_text("x")).collect()[0]
    assert r[0] == f"R${x:.2f}"
    assert r[1] == f"{x:.2%}"


def test_segment_intervals_brute_force(spark):
    base = data_dir("sf0.001")
    labels = jobs.segment_labels(spark, base).toPandas()
    got = {(r.activity, r.tier, r.location): r for r in jobs.segment_effect_intervals(spark, base).collect()}
    checked = 0
    for key, g in labels.groupby(["activity", "tier", "location"], dropna=False):
        key = tuple(None if (isinstance(k, float) and math.isnan(k)) else k for k in key)
        a = g.loc[g.is_target == "target", "order_total_amount"].dropna().to_numpy()
        b = g.loc[g.is_target == "control", "order_total_amount"].dropna().to_numpy()
        r = got[key]
        if len(a) == 0 or len(b) == 0:
            assert r.diff is None
            continue
        assert r.diff == pytest.approx(a.mean() - b.mean(), rel=1e-9, abs=1e-9)
        if len(a) < 2 or len(b) < 2:
            assert r.se is None and r.ci_low is None
            continue
        va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
        if va + vb == 0:
            assert r.se is None
            continue
        se = math.sqrt(va + vb)
        df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
        t_star = spark.range(1).select(student_t_quantile(0.975, F.lit(df))).collect()[0][0]
        assert r.se == pytest.approx(se, rel=1e-9)
        assert r.ci_low == pytest.approx(r.diff - t_star * se, rel=1e-9, abs=1e-9)
        assert r.ci_high == pytest.approx(r.diff + t_star * se, rel=1e-9, abs=1e-9)
        checked += 1
    assert checked > 0
    assert len(got) == labels.groupby(["activity", "tier", "location"], dropna=False).ngroups


def test_catalog_round_trips(spark, scratch):
    base = data_dir("sf0.001")
    source = read_table(spark, base, "delivery_orders")
    assert_same_rows(steps.scan_catalog_table(spark, base).collect(), source.collect())
    assert_same_rows(steps.register_orders_table(spark, base, f"{scratch}/t").collect(), source.collect())


def test_heavy_customers_brute_force(spark):
    base = data_dir("odd")
    fact = jobs.enrich_orders(spark, base).toPandas()
    totals = fact.groupby("is_target", dropna=False).size()
    counts = fact[fact.customer_id.notna()].groupby(["is_target", "customer_id"], dropna=False).size()
    expected = {}
    for (arm, cid), n in counts.items():
        arm_key = None if (isinstance(arm, float) and math.isnan(arm)) else arm
        share = n / totals[arm]
        if share >= 0.001:
            expected[(arm_key, cid)] = (int(n), share)
    got = {(r.is_target, r.customer_id): (r.orders, r.share, r.rank) for r in jobs.heavy_customers(spark, base).collect()}
    assert set(got) == set(expected)
    for k, (n, share, _rank) in got.items():
        assert n == expected[k][0] and share == pytest.approx(expected[k][1])
    for arm in {k[0] for k in got}:
        ranked = sorted((v for k, v in got.items() if k[0] == arm), key=lambda v: v[2])
        assert [v[2] for v in ranked] == list(range(1, len(ranked) + 1))
        assert all(a[0] >= b[0] for a, b in zip(ranked, ranked[1:]))

"""Physical plans: filters reach the scan, tests run in the JVM, no order-level self-join."""

import pytest
from pyspark.sql import functions as F

from armlytics.operators import enrich, metrics, segments
from armlytics.operators.effects import adjusted_spend_effect
from armlytics.plans import jobs
from armlytics.sources.tables import read_inputs, read_table
from conftest import data_dir
from helpers import plan_text, small_skew_limits


def _plan(df) -> str:
    return plan_text(df, "formatted")


def with_hot_customer(orders):
    """The orders with a third of them given to one customer."""
    hot = orders.where(F.col("customer_id").isNotNull()).select("customer_id").first()[0]
    return orders.repartition(8).withColumn(
        "customer_id", F.when(F.xxhash64("order_id") % 3 == 0, F.lit(hot)).otherwise(F.col("customer_id")))


def test_segment_tests_stay_in_the_jvm(spark):
    plan = _plan(jobs.segment_welch_test(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fanout_joins_only_customer_aggregates(spark):
    plan = _plan(jobs.join_segments_fanout(spark, data_dir("sf0.001")))
    # Every join below the final projection combines aggregated per-customer rows.
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("HashAggregate") >= 6


def test_window_filters_are_pushed_to_the_scan(spark):
    plan = _plan(jobs.conversion_ztest_window(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_created_at), GreaterThanOrEqual(order_created_at" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.conversion_by_arm(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans and all("items" not in s and "cpf" not in s for s in scans)


@pytest.mark.parametrize("analysis", [
    lambda fact: metrics.customer_metrics(fact),
    lambda fact: fact.select("customer_id", "is_target").distinct(),
    lambda fact: segments.segment_kpis(segments.segment_labels(fact)),
    lambda fact: segments.customer_groups(segments.segment_labels(fact)),
    lambda fact: fact.agg(F.count("*")),
])
def test_hot_customer_is_split_across_tasks(spark, analysis):
    with small_skew_limits(spark):
        i = read_inputs(spark, data_dir("sf0.1"))
        df = analysis(enrich.enrich_orders(with_hot_customer(i.orders), i.assignments, i.merchants, i.consumers))
        df.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(df)


@pytest.mark.parametrize("job", [
    lambda i, coupons, uses: adjusted_spend_effect(coupons, i, coupons.select("customer_id", F.when(F.col("coupon_kind").isNull(), "control").otherwise("target").alias("is_target"))),
])
def test_hot_customers_coupon_windows_are_split_across_tasks(spark, job):
    base = data_dir("sf0.1")
    orders, coupons, uses = (read_table(spark, base, name) for name in ("delivery_orders", "coupon_assignments", "coupon_redemptions"))
    with small_skew_limits(spark):
        df = job(with_hot_customer(orders), coupons, uses)
        df.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(df)


def test_bucketed_customer_dimension_is_not_shuffled(spark, scratch):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        i = read_inputs(spark, data_dir("sf0.001"))
        dim = enrich.bucketed_customer_dimension(i.assignments, i.consumers, f"{scratch}/dim")
        joined = i.orders.join(dim, "customer_id", "left")
        plan = plan_text(joined)
        assert plan.count("Exchange hashpartitioning(customer_id") == 1
        plain = i.orders.join(enrich.customer_dimension(i.assignments, i.consumers), "customer_id", "left")
        assert joined.count() == plain.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)

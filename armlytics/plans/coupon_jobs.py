"""Runnable jobs on coupons and on the next campaign, with the signature ``job(spark, base_dir, ...)``.

``base_dir`` holds ``coupon_assignments`` and ``coupon_redemptions`` next to the
tables that the other jobs read. Jobs that write take an output folder; without one
they use a fresh folder below the session's shared checkpoint root.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from armlytics.operators import accounts, coupons, effects, experiment_design, planning
from armlytics.session import run_folder
from armlytics.sources.tables import read_table, register_table
from armlytics.streaming import redemptions


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in names]


def coupon_variant_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which coupon kind and value earns most beyond the control arm?"""
    return coupons.coupon_variant_profit(*_tables(spark, base_dir, "coupon_assignments", "coupon_redemptions", "delivery_orders"))


def campaign_incremental_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Did the coupons earn more than they cost, compared with the control arm?"""
    return coupons.campaign_incremental_profit(*_tables(spark, base_dir, "delivery_orders", "ab_test_ref", "coupon_assignments", "coupon_redemptions"))


def coupon_response_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fast are coupons of each kind and value used?"""
    return coupons.coupon_response_curve(*_tables(spark, base_dir, "coupon_assignments", "coupon_redemptions"))


def coupon_use_barriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why were coupons not used: their value, their deadline or the ordering channel?"""
    return coupons.coupon_use_barriers(*_tables(spark, base_dir, "coupon_assignments", "coupon_redemptions", "delivery_orders"))


def coupon_redemption_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Misused and faulty coupon uses; sound and quarantined ones are written."""
    out_dir = out_dir or run_folder(spark, "redemption_audit")
    tables = _tables(spark, base_dir, "coupon_redemptions", "coupon_assignments", "delivery_orders")
    return coupons.coupon_redemption_audit(*tables, f"{out_dir}/redemptions", f"{out_dir}/quarantine")


def adjusted_spend_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Did the coupon change spend in the two weeks after each customer's start?"""
    return effects.adjusted_spend_effect(*_tables(spark, base_dir, "coupon_assignments", "delivery_orders", "ab_test_ref"))


def weekly_retention_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do customers keep ordering in the weeks after they got a coupon?"""
    return effects.weekly_retention_curve(*_tables(spark, base_dir, "coupon_assignments", "delivery_orders", "ab_test_ref"))


def coupon_uplift_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extra spend to expect from each customer with a coupon."""
    return effects.coupon_uplift_scores(*_tables(spark, base_dir, "delivery_orders", "ab_test_ref"))


def delivery_city_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """In which delivery cities did the coupon change the mean ticket?"""
    return effects.delivery_city_effects(*_tables(spark, base_dir, "delivery_orders", "ab_test_ref"))


def behaviour_segment_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the coupon work better for frequent, recent or app customers?"""
    return effects.behaviour_segment_effects(*_tables(spark, base_dir, "delivery_orders", "ab_test_ref"))


def scorecard_table(spark: SparkSession, orders: str, assignments: str, name: str, path: str) -> DataFrame:
    """The campaign's scorecard from catalog tables, saved at ``path`` as the catalog table ``name``."""
    return register_table(planning.campaign_scorecard(spark.table(orders), spark.table(assignments)), name, path)


def campaign_scorecard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Did the campaign move conversion, retention, ticket or revenue per customer?"""
    run = uuid.uuid4().hex[:12]
    names = [f"{name}_{run}" for name in ("delivery_orders", "ab_test_ref")]
    for table, name in zip(_tables(spark, base_dir, "delivery_orders", "ab_test_ref"), names, strict=True):
        table.createOrReplaceTempView(name)
    return scorecard_table(spark, *names, f"campaign_scorecard_{run}", f"{out_dir or run_folder(spark, 'scorecard')}/campaign_scorecard")


def segment_rollout_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which customer segments should get the coupon, and what would it earn?"""
    return planning.segment_rollout_forecast(*_tables(spark, base_dir, "delivery_orders", "ab_test_ref"))


def next_campaign_plan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which coupon does each customer get next? Those who get one are written."""
    tables = _tables(spark, base_dir, "coupon_assignments", "coupon_redemptions", "delivery_orders", "ab_test_ref")
    return planning.next_campaign_plan(*tables, f"{out_dir or run_folder(spark, 'next_campaign')}/coupons")


def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who has several accounts, and are they in both arms?"""
    return accounts.linked_accounts(*_tables(spark, base_dir, "delivery_orders", "ab_test_ref", "coupon_assignments"))


def anonymous_orders_export(spark: SparkSession, base_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The experiment's orders for publication, written without personal data.

    Without a ``secret`` a random one is used and forgotten, so that nobody can
    tie the codes to customers later.
    """
    out_path = f"{out_dir or run_folder(spark, 'anonymous_orders')}/orders"
    return accounts.anonymous_orders(*_tables(spark, base_dir, "delivery_orders", "ab_test_ref"), secret or secrets.token_hex(32), out_path)


def next_experiment_assignment(spark: SparkSession, base_dir: str, seed: int = 1, out_dir: str | None = None) -> DataFrame:
    """Random, balanced arms for the next experiment, written as a table."""
    out_dir = out_dir or run_folder(spark, "next_experiment")
    return experiment_design.next_experiment_assignment(*_tables(spark, base_dir, "consumers", "delivery_orders", "ab_test_ref"), seed, out_dir)


def stream_redeemed_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coupon uses matched to their orders as both stream in; the table written so far."""
    out_dir = out_dir or run_folder(spark, "redeemed_orders")
    uses, orders = (redemptions.file_stream(spark, f"{base_dir}/{name}.parquet*", name) for name in ("coupon_redemptions", "delivery_orders"))
    redemptions.redeemed_orders_stream(uses, orders, f"{out_dir}/matches", f"{out_dir}/_checkpoint")
    return spark.read.schema(redemptions.MATCH).parquet(f"{out_dir}/matches")

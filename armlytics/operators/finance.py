"""Campaign cost against margin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlytics import CONTROL, TARGET
from armlytics.functions import sql_snippets as _sql
from armlytics.operators.common import AMOUNT, is_arm

# Coupon face value in reais and the platform's margin on order value.
COUPON_VALUE = 10.0
MARGIN = 0.20

VIABILITY_COLUMNS = ["coupons", "control_avg_ticket", "revenue", "cost", "profit", "viable"]


def _viability(base: DataFrame, coupon: float, margin: float) -> DataFrame:
    revenue = F.col("coupons") * F.col("control_avg_ticket")
    return base.select(
        F.col("coupons").cast("long").alias("coupons"),
        "control_avg_ticket",
        revenue.alias("revenue"),
        (F.col("coupons") * F.lit(coupon)).alias("cost"),
        (revenue * F.lit(margin)).alias("profit"),
        ((revenue * F.lit(margin)) > (F.col("coupons") * F.lit(coupon))).alias("viable"),
    )


def campaign_viability(fact: DataFrame, coupon: float = COUPON_VALUE, margin: float = MARGIN) -> DataFrame:
    """Coupons charged per target-arm order row against margin on target revenue.

    revenue = coupons x control mean ticket; cost = coupons x coupon;
    profit = revenue x margin; viable = profit > cost. This is margin on all
    target orders, not incremental profit: the verdict reduces to
    ``control mean > coupon / margin``. One single-pass aggregate.
    """
    base = fact.agg(
        F.count_if(is_arm(TARGET)).alias("coupons"),
        F.avg(F.when(is_arm(CONTROL), F.col(AMOUNT))).alias("control_avg_ticket"),
    )
    return _viability(base, coupon, margin)


def campaign_viability_per_customer(
    fact: DataFrame, assignments: DataFrame, coupon: float = COUPON_VALUE, margin: float = MARGIN
) -> DataFrame:
    """Viability with one coupon per distinct assigned target customer instead of per order."""
    coupons = (
        assignments.where(is_arm(TARGET)).agg(F.count_distinct("customer_id").alias("c")).scalar()
    )
    base = fact.agg(F.avg(F.when(is_arm(CONTROL), F.col(AMOUNT))).alias("control_avg_ticket")) \
        .withColumn("coupons", coupons)
    return _viability(base, coupon, margin)


def report_text_values(conversion: DataFrame, viability: DataFrame) -> DataFrame:
    """Headline conversion rates and viability money figures as report text (one row)."""
    from armlytics.functions.formatting import currency_text, percent_text, verdict_text

    rates = conversion.agg(
        F.max(F.when(is_arm(TARGET), F.col("conversion_rate"))).alias("t"),
        F.max(F.when(is_arm(CONTROL), F.col("conversion_rate"))).alias("c"),
    ).select(F.struct("*")).scalar()
    return viability.select(
        percent_text(rates["t"]).alias("target_conversion"),
        percent_text(rates["c"]).alias("control_conversion"),
        currency_text("revenue").alias("revenue_text"),
        currency_text("cost").alias("cost_text"),
        currency_text("profit").alias("profit_text"),
        verdict_text("viable").alias("verdict"),
    )


# -- independent SQL statements of the same results (DuckDB, over views named like the inputs) --

CAMPAIGN_VIABILITY_SQL = f"""WITH {_sql.FACT_CTE}, b AS (
  SELECT count(*) FILTER (WHERE is_target = 'target') AS coupons,
         avg(order_total_amount) FILTER (WHERE is_target = 'control') AS control_avg_ticket FROM fact
)
SELECT coupons, control_avg_ticket, coupons * control_avg_ticket AS revenue, coupons * 10.0 AS cost,
       coupons * control_avg_ticket * 0.2 AS profit,
       coupons * control_avg_ticket * 0.2 > coupons * 10.0 AS viable FROM b"""

CAMPAIGN_VIABILITY_PER_CUSTOMER_SQL = f"""WITH {_sql.FACT_CTE}, b AS (
  SELECT (SELECT count(DISTINCT customer_id) FROM ab_test_ref WHERE is_target = 'target') AS coupons,
         avg(order_total_amount) FILTER (WHERE is_target = 'control') AS control_avg_ticket FROM fact
)
SELECT coupons, control_avg_ticket, coupons * control_avg_ticket AS revenue, coupons * 10.0 AS cost,
       coupons * control_avg_ticket * 0.2 AS profit,
       coupons * control_avg_ticket * 0.2 > coupons * 10.0 AS viable FROM b"""

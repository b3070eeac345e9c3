"""Two-arm significance tests of order value."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlytics import CONTROL, TARGET
from armlytics.functions import sql_snippets as _sql
from armlytics.functions.stats import welch
from armlytics.operators.common import (
    AMOUNT, ARM, WELCH_COLUMNS, arm_moments, in_window, is_arm, utc, utc_date, with_welch,
)

CAMPAIGN_START = utc(2019, 1, 1)


def welch_from_moments(moments: DataFrame) -> DataFrame:
    """Append a two-sided Welch test (t_stat, p_value) to every row of a moments table.

    Input columns target_n, target_mean, target_var, control_n, control_mean,
    control_var; other columns pass through. Rows are never added or dropped.
    The statistic is plain Column arithmetic and the tail probability a JVM
    call, so the test runs inside whole-stage code generation.
    """
    w = welch("target_n", "target_mean", "target_var", "control_n", "control_mean", "control_var")
    return moments.withColumns({"t_stat": w["t_stat"], "p_value": w["p_value"]})


def two_arm_welch(df: DataFrame, value: str, keys: list[str] | None = None,
                  absent_as_null: bool = False) -> DataFrame:
    """Welch test of ``value``, target against control, overall or per group of ``keys``."""
    keys = keys or []
    grouped = df.groupBy(*keys) if keys else df
    moments = grouped.agg(*arm_moments(value, absent_as_null=absent_as_null))
    return with_welch(moments).select(*keys, *WELCH_COLUMNS)


def ticket_welch_test(metrics: DataFrame) -> DataFrame:
    """Welch test of per-customer mean ticket, from ``customer_metrics`` rows."""
    return two_arm_welch(metrics, "avg_ticket")


def ticket_welch_test_order_grain(fact: DataFrame) -> DataFrame:
    """Welch test of order amount over all fact rows, target against control."""
    return two_arm_welch(fact, AMOUNT)


def pre_period_balance_test(
    orders: DataFrame, assignments: DataFrame, start: datetime = CAMPAIGN_START
) -> DataFrame:
    """Welch test of pre-campaign per-customer mean ticket, to check the arms were comparable."""
    pre = (
        orders.where((F.col("order_created_at") < F.lit(start)) & F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.avg(AMOUNT).alias("pre_avg_ticket"))
    )
    pairs = assignments.where(F.col(ARM).isin(TARGET, CONTROL)).select("customer_id", ARM).distinct()
    return two_arm_welch(pairs.join(pre, "customer_id", "inner"), "pre_avg_ticket")


def daily_cumulative_ticket_test(
    fact: DataFrame, start: datetime = utc(2018, 12, 1), end: datetime = utc(2019, 2, 1)
) -> DataFrame:
    """The order-amount Welch test on all data from ``start`` up to the end of each day.

    Daily per-arm count, mean and sum of squared deviations are computed in
    one aggregate; the running moments are then merged day by day with the
    pairwise update of Chan et al., which is exact and stable, over a calendar
    of every day in [start, end).
    """
    sample = fact.where(
        in_window("order_created_at", start, end) & F.col(ARM).isin(TARGET, CONTROL) & F.col(AMOUNT).isNotNull()
    )
    daily = sample.groupBy(utc_date("order_created_at").alias("order_date")).agg(
        *[
            expr
            for label in (TARGET, CONTROL)
            for expr in (
                F.count(F.when(is_arm(label), F.col(AMOUNT))).alias(f"{label}_dn"),
                F.avg(F.when(is_arm(label), F.col(AMOUNT))).alias(f"{label}_dm"),
                (F.var_pop(F.when(is_arm(label), F.col(AMOUNT)))
                 * F.count(F.when(is_arm(label), F.col(AMOUNT)))).alias(f"{label}_dm2"),
            )
        ]
    )
    spark = fact.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(utc_date(F.lit(start)), F.date_sub(utc_date(F.lit(end)), 1))).alias("order_date")
    )
    days = calendar.join(daily, "order_date", "left")
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def merge(acc, d):
        nb = F.coalesce(d["n"], F.lit(0))
        n = acc["n"] + nb
        delta = F.coalesce(d["m"], F.lit(0.0)) - acc["m"]
        return F.when(nb == 0, acc).otherwise(F.struct(
            n.alias("n"),
            (acc["m"] + delta * nb / n).alias("m"),
            (acc["m2"] + F.coalesce(d["m2"], F.lit(0.0)) + delta * delta * acc["n"] * nb / n).alias("m2"),
        ))

    cols = {}
    for label in (TARGET, CONTROL):
        hist = F.collect_list(F.struct(
            F.col(f"{label}_dn").alias("n"), F.col(f"{label}_dm").alias("m"), F.col(f"{label}_dm2").alias("m2")
        )).over(upto)
        zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("m"), F.lit(0.0).alias("m2"))
        cols[f"_{label}"] = F.aggregate(hist, zero, merge)
    running = days.select("order_date", *(v.alias(k) for k, v in cols.items()))
    moments = running.select(
        "order_date",
        *[
            expr
            for label in (TARGET, CONTROL)
            for expr in (
                F.col(f"_{label}.n").alias(f"{label}_n"),
                F.when(F.col(f"_{label}.n") > 0, F.col(f"_{label}.m")).alias(f"{label}_mean"),
                F.when(F.col(f"_{label}.n") > 1, F.col(f"_{label}.m2") / (F.col(f"_{label}.n") - 1)).alias(f"{label}_var"),
            )
        ],
    )
    return with_welch(moments).select("order_date", *WELCH_COLUMNS).orderBy("order_date")


# -- independent SQL statements of the same results (DuckDB, over views named like the inputs) --

TICKET_WELCH_TEST_SQL = f"""WITH {_sql.FACT_CTE}, cm AS (
  SELECT customer_id, is_target, avg(order_total_amount) AS avg_ticket FROM fact GROUP BY ALL
) {_sql.welch_over("SELECT " + _sql.arm_moments("avg_ticket") + " FROM cm")}"""

TICKET_WELCH_TEST_ORDER_GRAIN_SQL = f"""WITH {_sql.FACT_CTE}
{_sql.welch_over("SELECT " + _sql.arm_moments("order_total_amount") + " FROM fact")}"""

PRE_PERIOD_BALANCE_TEST_SQL = f"""WITH pre AS (
  SELECT customer_id, avg(order_total_amount) AS pre_avg_ticket FROM delivery_orders
  WHERE order_created_at < TIMESTAMPTZ '2019-01-01 00:00:00+00' AND customer_id IS NOT NULL GROUP BY ALL
), p AS (
  SELECT DISTINCT customer_id, is_target FROM ab_test_ref WHERE is_target IN ('target', 'control')
), v AS (SELECT p.is_target, pre.pre_avg_ticket FROM p JOIN pre ON p.customer_id = pre.customer_id)
{_sql.welch_over("SELECT " + _sql.arm_moments("pre_avg_ticket") + " FROM v")}"""

DAILY_CUMULATIVE_TICKET_TEST_SQL = f"""WITH {_sql.FACT_CTE},
days AS (SELECT CAST(d AS DATE) AS order_date FROM range(DATE '2018-12-01', DATE '2019-02-01', INTERVAL 1 DAY) t(d)),
s AS (
  SELECT is_target, order_total_amount, CAST(timezone('UTC', order_created_at) AS DATE) AS day FROM fact
  WHERE order_created_at >= TIMESTAMPTZ '2018-12-01 00:00:00+00'
    AND order_created_at < TIMESTAMPTZ '2019-02-01 00:00:00+00'
    AND is_target IN ('target', 'control') AND order_total_amount IS NOT NULL
), m AS (
  SELECT days.order_date, {_sql.arm_moments("s.order_total_amount").replace("is_target", "s.is_target")}
  FROM days LEFT JOIN s ON s.day <= days.order_date GROUP BY days.order_date
)
{_sql.welch_over("SELECT * FROM m", "order_date")}"""

WELCH_FROM_MOMENTS_SQL = f"""WITH {_sql.LABELS_CTE}, mo AS (
  SELECT activity, tier, location, {_sql.arm_moments("order_total_amount", absent_as_null=True)}
  FROM labels GROUP BY ALL
), w AS ({_sql.welch_over("SELECT * FROM mo", "activity, tier, location, v1, v2")})
SELECT activity, tier, location, target_n, target_mean, v1 AS target_var, control_n, control_mean,
       v2 AS control_var, t_stat, p_value FROM w"""

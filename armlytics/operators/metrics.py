"""Customer, conversion, retention and monitoring metrics per experiment arm."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlytics import CONTROL, TARGET
from armlytics.functions import sql_snippets as _sql
from armlytics.functions.stats import pooled_ztest
from armlytics.operators.common import AMOUNT, ARM, in_window, is_arm, utc, utc_date

ANALYSIS_START = utc(2018, 12, 1)
ANALYSIS_END = utc(2019, 2, 1)


def customer_metrics(fact: DataFrame) -> DataFrame:
    """Order count, total spend and mean ticket per (customer_id, is_target), NULLs as groups."""
    return fact.groupBy("customer_id", ARM).agg(
        F.count("*").alias("n_orders"),
        F.sum(AMOUNT).alias("total_spend"),
        F.avg(AMOUNT).alias("avg_ticket"),
    )


def conversion_by_arm(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Share of assigned customers who ordered, per arm label of the assignment table.

    total_customers counts assignment rows (repeats included);
    ordering_customers counts distinct (customer, label) pairs among orders
    joined to assignments, so the NULL label always gets 0.

    Plan: the orders contribute only their distinct customer ids (partially
    aggregated before the shuffle), which are joined to the assignments.
    """
    buyers = (
        orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        .withColumn("_ordered", F.lit(True))
    )
    flagged = assignments.select("customer_id", ARM).join(buyers, "customer_id", "left")
    return flagged.groupBy(ARM).agg(
        F.count("*").alias("total_customers"),
        F.count_distinct(
            F.when(F.col("_ordered") & F.col(ARM).isNotNull(), F.col("customer_id"))
        ).alias("ordering_customers"),
    ).withColumn("conversion_rate", F.col("ordering_customers") / F.col("total_customers"))


def ztest_from_counts(counts: DataFrame, x: str, n: str, arm: str = ARM) -> DataFrame:
    """Pooled two-proportion z-test, target against control, from per-label success and trial counts."""
    one = counts.agg(
        F.coalesce(F.sum(F.when(is_arm(TARGET, arm), F.col(x))), F.lit(0)).alias("x1"),
        F.coalesce(F.sum(F.when(is_arm(TARGET, arm), F.col(n))), F.lit(0)).alias("n1"),
        F.coalesce(F.sum(F.when(is_arm(CONTROL, arm), F.col(x))), F.lit(0)).alias("x2"),
        F.coalesce(F.sum(F.when(is_arm(CONTROL, arm), F.col(n))), F.lit(0)).alias("n2"),
    )
    z = pooled_ztest("x1", "n1", "x2", "n2")
    return one.select(*(z[k].alias(k) for k in ("target_rate", "control_rate", "z_stat", "p_value")))


def conversion_ztest(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Two-sided pooled z-test of all-time conversion, target against control."""
    return ztest_from_counts(conversion_by_arm(orders, assignments), "ordering_customers", "total_customers")


def conversion_ztest_window(
    orders: DataFrame, assignments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Conversion z-test counting only customers who ordered inside [start, end).

    n = assignment rows per arm (repeats included); x = distinct customers of
    that arm with an order in the window.
    """
    buyers = (
        orders.where(in_window("order_created_at", start, end) & F.col("customer_id").isNotNull())
        .select("customer_id").distinct().withColumn("_ordered", F.lit(True))
    )
    flagged = assignments.select("customer_id", ARM).where(F.col(ARM).isin(TARGET, CONTROL)) \
        .join(buyers, "customer_id", "left")
    one = flagged.agg(
        F.count_if(is_arm(TARGET)).alias("target_customers"),
        F.count_distinct(F.when(is_arm(TARGET) & F.col("_ordered"), F.col("customer_id"))).alias("target_converted"),
        F.count_if(is_arm(CONTROL)).alias("control_customers"),
        F.count_distinct(F.when(is_arm(CONTROL) & F.col("_ordered"), F.col("customer_id"))).alias("control_converted"),
    )
    z = pooled_ztest("target_converted", "target_customers", "control_converted", "control_customers")
    return one.withColumns({"z_stat": z["z_stat"], "p_value": z["p_value"]})


def retention_by_arm(
    orders: DataFrame, assignments: DataFrame, start: datetime = ANALYSIS_START, end: datetime = ANALYSIS_END
) -> DataFrame:
    """Share of ordering customers per arm with two or more distinct orders in [start, end).

    A customer listed under both labels counts under both. Always two rows,
    target then control.
    """
    per_customer = (
        orders.where(in_window("order_created_at", start, end) & F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.count_distinct("order_id").alias("_k"))
    )
    pairs = assignments.where(F.col(ARM).isin(TARGET, CONTROL)).select("customer_id", ARM).distinct()
    joined = pairs.join(per_customer, "customer_id", "inner")
    one = joined.agg(
        F.count_if(is_arm(TARGET)).alias("t_n"), F.count_if(is_arm(TARGET) & (F.col("_k") >= 2)).alias("t_x"),
        F.count_if(is_arm(CONTROL)).alias("c_n"), F.count_if(is_arm(CONTROL) & (F.col("_k") >= 2)).alias("c_x"),
    )
    rows = one.select(F.inline(F.array(
        F.struct(F.lit(TARGET).alias(ARM), F.col("t_n").alias("ordering_customers"),
                 F.col("t_x").alias("retained_customers")),
        F.struct(F.lit(CONTROL).alias(ARM), F.col("c_n").alias("ordering_customers"),
                 F.col("c_x").alias("retained_customers")),
    )))
    return rows.withColumn(
        "retention_rate",
        F.when(F.col("ordering_customers") > 0, F.col("retained_customers") / F.col("ordering_customers")),
    )


def retention_ztest(orders: DataFrame, assignments: DataFrame,
                    start: datetime = ANALYSIS_START, end: datetime = ANALYSIS_END) -> DataFrame:
    """Two-sided pooled z-test of retention, target against control."""
    return ztest_from_counts(
        retention_by_arm(orders, assignments, start, end), "retained_customers", "ordering_customers"
    )


def daily_orders_by_arm(fact: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue per UTC calendar day and arm label."""
    return fact.groupBy(utc_date("order_created_at").alias("order_date"), ARM).agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(AMOUNT).alias("revenue"),
    )


def order_frequency_by_arm(fact: DataFrame) -> DataFrame:
    """How many customers of each arm placed k distinct orders, for every k present."""
    per_customer = (
        fact.where(F.col(ARM).isin(TARGET, CONTROL) & F.col("customer_id").isNotNull())
        .groupBy(ARM, "customer_id").agg(F.count_distinct("order_id").alias("n_orders"))
    )
    return per_customer.groupBy(ARM, "n_orders").agg(F.count("*").alias("customers"))


# -- independent SQL statements of the same results (DuckDB, over views named like the inputs) --

CUSTOMER_METRICS_SQL = f"""WITH {_sql.FACT_CTE}
SELECT customer_id, is_target, count(*) AS n_orders, sum(order_total_amount) AS total_spend,
       avg(order_total_amount) AS avg_ticket
FROM fact GROUP BY customer_id, is_target"""

CONVERSION_BY_ARM_SQL = """
WITH conv AS (
  SELECT a.is_target, count(DISTINCT o.customer_id) AS ordering_customers
  FROM delivery_orders o JOIN ab_test_ref a ON o.customer_id = a.customer_id
  WHERE a.is_target IS NOT NULL GROUP BY a.is_target
), tot AS (SELECT is_target, count(*) AS total_customers FROM ab_test_ref GROUP BY is_target)
SELECT tot.is_target, total_customers, coalesce(ordering_customers, 0) AS ordering_customers,
       coalesce(ordering_customers, 0) / total_customers AS conversion_rate
FROM tot LEFT JOIN conv ON tot.is_target IS NOT DISTINCT FROM conv.is_target
"""

CONVERSION_ZTEST_SQL = "WITH c AS (" + CONVERSION_BY_ARM_SQL + ") " + _sql.ztest_over(
    "SELECT coalesce(sum(ordering_customers) FILTER (WHERE is_target = 'target'), 0) AS x1, "
    "coalesce(sum(total_customers) FILTER (WHERE is_target = 'target'), 0) AS n1, "
    "coalesce(sum(ordering_customers) FILTER (WHERE is_target = 'control'), 0) AS x2, "
    "coalesce(sum(total_customers) FILTER (WHERE is_target = 'control'), 0) AS n2 FROM c")

CONVERSION_ZTEST_WINDOW_SQL = """
WITH buyers AS (
  SELECT DISTINCT customer_id FROM delivery_orders
  WHERE order_created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND order_created_at < TIMESTAMPTZ '2019-02-01 00:00:00+00'
), c AS (
  SELECT count(*) FILTER (WHERE is_target = 'target') AS n1,
         (SELECT count(DISTINCT a.customer_id) FROM ab_test_ref a JOIN buyers b ON a.customer_id = b.customer_id
          WHERE a.is_target = 'target') AS x1,
         count(*) FILTER (WHERE is_target = 'control') AS n2,
         (SELECT count(DISTINCT a.customer_id) FROM ab_test_ref a JOIN buyers b ON a.customer_id = b.customer_id
          WHERE a.is_target = 'control') AS x2
  FROM ab_test_ref
), z AS (""" + _sql.ztest_over("SELECT * FROM c", "x1, n1, x2, n2, ") + """)
SELECT CAST(n1 AS BIGINT) AS target_customers, CAST(x1 AS BIGINT) AS target_converted,
       CAST(n2 AS BIGINT) AS control_customers, CAST(x2 AS BIGINT) AS control_converted, z_stat, p_value FROM z
"""

RETENTION_BY_ARM_SQL = """
WITH w AS (
  SELECT customer_id, count(DISTINCT order_id) AS k FROM delivery_orders
  WHERE customer_id IS NOT NULL
    AND order_created_at >= TIMESTAMPTZ '2018-12-01 00:00:00+00'
    AND order_created_at < TIMESTAMPTZ '2019-02-01 00:00:00+00'
  GROUP BY customer_id
), arms AS (SELECT * FROM (VALUES ('target'), ('control')) t(is_target)),
p AS (SELECT DISTINCT customer_id, is_target FROM ab_test_ref WHERE is_target IN ('target', 'control'))
SELECT arms.is_target, count(w.customer_id) AS ordering_customers,
       count(w.customer_id) FILTER (WHERE w.k >= 2) AS retained_customers,
       CASE WHEN count(w.customer_id) > 0
            THEN (count(w.customer_id) FILTER (WHERE w.k >= 2)) / count(w.customer_id) END AS retention_rate
FROM arms LEFT JOIN p ON arms.is_target = p.is_target LEFT JOIN w ON p.customer_id = w.customer_id
GROUP BY arms.is_target
"""

RETENTION_ZTEST_SQL = "WITH r AS (" + RETENTION_BY_ARM_SQL + ") " + _sql.ztest_over(
    "SELECT sum(retained_customers) FILTER (WHERE is_target = 'target') AS x1, "
    "sum(ordering_customers) FILTER (WHERE is_target = 'target') AS n1, "
    "sum(retained_customers) FILTER (WHERE is_target = 'control') AS x2, "
    "sum(ordering_customers) FILTER (WHERE is_target = 'control') AS n2 FROM r")

DAILY_ORDERS_BY_ARM_SQL = f"""WITH {_sql.FACT_CTE}
SELECT CAST(timezone('UTC', order_created_at) AS DATE) AS order_date, is_target, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(order_total_amount) AS revenue
FROM fact GROUP BY ALL"""

ORDER_FREQUENCY_BY_ARM_SQL = f"""WITH {_sql.FACT_CTE}, k AS (
  SELECT is_target, customer_id, count(DISTINCT order_id) AS n_orders FROM fact
  WHERE is_target IN ('target', 'control') AND customer_id IS NOT NULL GROUP BY ALL
)
SELECT is_target, n_orders, count(*) AS customers FROM k GROUP BY ALL"""


def heavy_customers(fact: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Customers holding at least ``min_share`` of their arm's fact rows, ranked within the arm.

    Sizes the skew a hot customer brings and spots test or corporate
    accounts. The threshold bounds the result to 1 / ``min_share`` customers
    per arm, so the ranking window holds a bounded set, never a whole arm.
    Per-arm totals are a table with one row a label.
    """
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy(ARM, "customer_id") \
        .agg(F.count("*").alias("orders"))
    totals = F.broadcast(fact.groupBy(ARM).agg(F.count("*").alias("_arm_rows")))
    shares = per_customer.join(totals, per_customer[ARM].eqNullSafe(totals[ARM]), "inner").select(
        per_customer[ARM], "customer_id", "orders", (F.col("orders") / F.col("_arm_rows")).alias("share"))
    heavy = shares.where(F.col("share") >= F.lit(min_share))
    by_arm = Window.partitionBy(ARM).orderBy(F.col("orders").desc(), F.col("customer_id"))
    return heavy.withColumn("rank", F.row_number().over(by_arm).cast("int"))

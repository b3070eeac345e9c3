"""The individual Spark steps of the analysis, each as a job over the input tables.

These are the plain DataFrame calls the analyses are made of: catalog reads,
projections, filters, single joins, counts, a pivot and column expressions.
Each runs over the whole tables in ``base_dir`` so it can be checked and timed
on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlytics import CONTROL, TARGET, schemas
from armlytics.functions import sql_snippets as _sql
from armlytics.functions.labels import activity_from_flag, ticket_tier
from armlytics.operators import enrich, metrics, segments
from armlytics.operators.common import AMOUNT, ARM, is_arm
from armlytics.session import run_folder
from armlytics.sources.tables import read_inputs, read_table, register_table


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    i = read_inputs(spark, base_dir)
    return enrich.enrich_orders(i.orders, i.assignments, i.merchants, i.consumers)


def scan_catalog_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the inputs as session views and read the orders back by name."""
    for name in ("delivery_orders", "consumers", "merchants", "ab_test_ref"):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return spark.table("delivery_orders")


def register_orders_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Store the orders as a Parquet table registered in the session catalog."""
    path = path or run_folder(spark, "orders_table")
    name = f"orders_{uuid.uuid4().hex[:12]}"
    return register_table(read_table(spark, base_dir, "delivery_orders"), name, path)


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact narrowed to the columns the tests read."""
    return _fact(spark, base_dir).select("customer_id", ARM, "active", AMOUNT, "merchant_state")


def derive_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Computed columns added to the fact: activity and ticket tier."""
    return _fact(spark, base_dir).withColumns({
        "activity": activity_from_flag("active"), "tier": ticket_tier(AMOUNT),
    }).select("order_id", ARM, AMOUNT, "activity", "tier")


def rename_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment rows per arm, with the generic count column renamed."""
    i = read_inputs(spark, base_dir)
    return i.assignments.groupBy(ARM).count().withColumnRenamed("count", "total_customers")


def drop_qualified_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with their merchant's attributes under the merchants' own column names, without the merchant's key."""
    own_names = schemas.ORDERS.fieldNames() + enrich.MERCHANT_COLUMNS
    return join_merchants(spark, base_dir).select(*own_names).withColumnRenamed("merchant_created_at", "created_at")


def filter_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows of the target arm; NULL arms match neither arm."""
    return _fact(spark, base_dir).where(is_arm(TARGET)).select("order_id", "customer_id", ARM, AMOUNT)


def filter_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with an amount, the predicate written as SQL text."""
    return _fact(spark, base_dir).filter("order_total_amount IS NOT NULL").select("order_id", AMOUNT)


def filter_amount_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows in the half-open silver range [40, 70)."""
    a = F.col(AMOUNT)
    return _fact(spark, base_dir).where((a >= 40) & (a < 70)).select("order_id", AMOUNT)


def fill_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment rows and ordering customers per arm, 0 where nobody ordered."""
    i = read_inputs(spark, base_dir)
    return metrics.conversion_by_arm(i.orders, i.assignments).drop("conversion_rate")


def join_arm_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment rows and ordering customers per arm, NULL where nobody ordered."""
    return fill_null_counts(spark, base_dir).withColumn("ordering_customers", F.nullif("ordering_customers", F.lit(0)))


def join_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order tagged with its customer's arm."""
    i = read_inputs(spark, base_dir)
    return enrich.join_assignments(i.orders, i.assignments)


def join_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with its merchant's attributes (keys named differently on the two sides)."""
    i = read_inputs(spark, base_dir)
    m = enrich.merchant_dimension(i.merchants)
    return i.orders.join(m, i.orders["merchant_id"] == m["id"], "left").drop(m["id"])


def join_consumers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with its consumer profile."""
    i = read_inputs(spark, base_dir)
    return i.orders.join(enrich.consumer_dimension(i.consumers), "customer_id", "left")


def count_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of target-arm fact rows, as a one-row table."""
    return _fact(spark, base_dir).agg(F.count_if(is_arm(TARGET)).alias("target_rows"))


def distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (customer, arm) pairs among the fact rows."""
    return _fact(spark, base_dir).select("customer_id", ARM).distinct()


def converters_per_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with at least one order, per arm label."""
    pairs = metrics.customer_metrics(_fact(spark, base_dir))
    return pairs.groupBy(ARM).agg(F.count("*").alias("ordering_customers"))


def arm_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment rows per arm label."""
    return rename_column(spark, base_dir)


def control_avg_ticket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-weighted mean amount of the control arm."""
    return _fact(spark, base_dir).agg(F.avg(F.when(is_arm(CONTROL), F.col(AMOUNT))).alias("control_avg_ticket"))


def count_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct customers per segment and arm (NULL ids skipped)."""
    labels = segments.segment_labels(_fact(spark, base_dir))
    return labels.groupBy(*segments.SEGMENT_KEYS, ARM).agg(F.count_distinct("customer_id").alias("customers"))


def conditional_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with an amount per segment and arm."""
    labels = segments.segment_labels(_fact(spark, base_dir))
    return labels.groupBy(*segments.SEGMENT_KEYS, ARM).agg(
        F.count_if(F.col(AMOUNT).isNotNull()).alias("rows_with_amount"))


def pivot_arms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-segment moments spread into target_* and control_* columns; rows of other arms only keep their segment."""
    return segments.segment_moments_by_arm(segments.segment_labels(_fact(spark, base_dir)))


def case_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match tier labels with a default, per fact row."""
    a = F.col(AMOUNT)
    tier = F.when(a >= 70, "gold").when(a >= 40, "silver").otherwise("bronze")
    return _fact(spark, base_dir).select("order_id", AMOUNT, tier.alias("tier"))


def ratio_arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion as a percentage per arm label, safe against a zero denominator."""
    conv = fill_null_counts(spark, base_dir)
    return conv.select(ARM, (F.try_divide(F.col("ordering_customers"), F.col("total_customers")) * 100)
                       .alias("conversion_pct"))


def math_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard error, the squared variance sum of the Welch df numerator, and |t| per segment."""
    m = segments.segment_moments_by_arm(segments.segment_labels(_fact(spark, base_dir)))
    var_sum = F.col("target_var") / F.col("target_n") + F.col("control_var") / F.col("control_n")
    ok = (F.col("target_n") >= 2) & (F.col("control_n") >= 2)
    se = F.when(ok, F.sqrt(var_sum))
    return m.select(*segments.SEGMENT_KEYS, se.alias("se"), F.when(ok, F.pow(var_sum, 2)).alias("var_sum_squared"),
                    F.when(ok & (se > 0), F.abs(F.col("target_mean") - F.col("control_mean")) / se).alias("abs_t"))


def struct_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-segment test results packed into one struct column and read back by field."""
    tests = segments.segment_welch_test(segments.segment_labels(_fact(spark, base_dir)), "fanout")
    packed = tests.select(*segments.SEGMENT_KEYS, F.struct("t_stat", "p_value").alias("ttest"))
    return packed.select(*segments.SEGMENT_KEYS, F.col("ttest.t_stat").alias("t_stat"),
                         F.col("ttest").getField("p_value").alias("p_value"))


def segment_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity label of every fact row from the consumer flag."""
    return segments.segment_labels(_fact(spark, base_dir)).select("order_id", "customer_id", "activity")


def segment_ticket_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket tier of every fact row from its own amount."""
    return segments.segment_labels(_fact(spark, base_dir)).select("order_id", AMOUNT, "tier")


def segment_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location of every fact row: the merchant's state."""
    return segments.segment_labels(_fact(spark, base_dir)).select("order_id", "location")


def segment_delivery_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location of every fact row by where it was delivered."""
    return segments.segment_labels(_fact(spark, base_dir), location="delivery_address_state") \
        .select("order_id", "location")


def arm_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-arm weighted samples of segment labels and amounts at fan-out grain (not written)."""
    return segments.export_arm_samples(segments.segment_labels(_fact(spark, base_dir)))


def segment_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and sample variance of order amount per segment and arm."""
    return segments.segment_arm_moments(segments.segment_labels(_fact(spark, base_dir)))


def format_report_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion rates as percent text and viability money figures as currency text."""
    from armlytics.plans.jobs import report_text_values

    return report_text_values(spark, base_dir)


# -- independent SQL statements of the same results (DuckDB, over views named like the inputs) --

PROJECT_COLUMNS_SQL = f"WITH {_sql.FACT_CTE} SELECT customer_id, is_target, active, order_total_amount, " \
                      "merchant_state FROM fact"

DERIVE_COLUMN_SQL = f"WITH {_sql.LABELS_CTE} SELECT order_id, is_target, order_total_amount, activity, tier " \
                    "FROM labels"

ARM_SIZES_SQL = "SELECT is_target, count(*) AS total_customers FROM ab_test_ref GROUP BY is_target"

CONVERTERS_PER_ARM_SQL = f"""WITH {_sql.FACT_CTE}
SELECT is_target, count(*) AS ordering_customers FROM (SELECT DISTINCT customer_id, is_target FROM fact)
GROUP BY is_target"""

JOIN_ARM_AGGREGATES_SQL = f"""WITH {_sql.FACT_CTE},
sizes AS ({ARM_SIZES_SQL}),
conv AS (SELECT is_target, count(*) AS ordering_customers
         FROM (SELECT DISTINCT customer_id, is_target FROM fact) GROUP BY is_target)
SELECT sizes.is_target, total_customers, ordering_customers FROM sizes LEFT JOIN conv
ON sizes.is_target = conv.is_target"""

FILL_NULL_COUNTS_SQL = f"""SELECT is_target, total_customers, coalesce(ordering_customers, 0) AS ordering_customers
FROM ({JOIN_ARM_AGGREGATES_SQL})"""

RATIO_ARITHMETIC_SQL = f"""SELECT is_target, ordering_customers / total_customers * 100 AS conversion_pct
FROM ({FILL_NULL_COUNTS_SQL})"""

FILTER_ARM_SQL = f"WITH {_sql.FACT_CTE} SELECT order_id, customer_id, is_target, order_total_amount FROM fact " \
                 "WHERE is_target = 'target'"

FILTER_NOT_NULL_SQL = f"WITH {_sql.FACT_CTE} SELECT order_id, order_total_amount FROM fact " \
                      "WHERE order_total_amount IS NOT NULL"

FILTER_AMOUNT_RANGE_SQL = f"WITH {_sql.FACT_CTE} SELECT order_id, order_total_amount FROM fact " \
                          "WHERE order_total_amount >= 40 AND order_total_amount < 70"

COUNT_FILTERED_SQL = f"WITH {_sql.FACT_CTE} SELECT count(*) FILTER (WHERE is_target = 'target') AS target_rows " \
                     "FROM fact"

DISTINCT_CUSTOMERS_SQL = f"WITH {_sql.FACT_CTE} SELECT DISTINCT customer_id, is_target FROM fact"

CONTROL_AVG_TICKET_SQL = f"WITH {_sql.FACT_CTE} SELECT avg(order_total_amount) FILTER " \
                         "(WHERE is_target = 'control') AS control_avg_ticket FROM fact"

COUNT_DISTINCT_CUSTOMERS_SQL = f"""WITH {_sql.LABELS_CTE}
SELECT activity, tier, location, is_target, count(DISTINCT customer_id) AS customers FROM labels GROUP BY ALL"""

CONDITIONAL_COUNT_SQL = f"""WITH {_sql.LABELS_CTE}
SELECT activity, tier, location, is_target, count(*) FILTER (WHERE order_total_amount IS NOT NULL)
       AS rows_with_amount FROM labels GROUP BY ALL"""

PIVOT_ARMS_SQL = f"""WITH {_sql.LABELS_CTE}, m AS (
  SELECT activity, tier, location, is_target, count(order_total_amount) AS n, avg(order_total_amount) AS mean,
         var_samp(order_total_amount) AS var FROM labels GROUP BY ALL
)
SELECT activity, tier, location,
       max(n) FILTER (WHERE is_target = 'target') AS target_n,
       max(mean) FILTER (WHERE is_target = 'target') AS target_mean,
       max(var) FILTER (WHERE is_target = 'target') AS target_var,
       max(n) FILTER (WHERE is_target = 'control') AS control_n,
       max(mean) FILTER (WHERE is_target = 'control') AS control_mean,
       max(var) FILTER (WHERE is_target = 'control') AS control_var
FROM m GROUP BY activity, tier, location"""

CASE_WHEN_SQL = f"WITH {_sql.LABELS_CTE} SELECT order_id, order_total_amount, tier FROM labels"

SEGMENT_ACTIVITY_SQL = f"WITH {_sql.LABELS_CTE} SELECT order_id, customer_id, activity FROM labels"

SEGMENT_TICKET_TIER_SQL = CASE_WHEN_SQL

SEGMENT_LOCATION_SQL = f"WITH {_sql.LABELS_CTE} SELECT order_id, location FROM labels"

SEGMENT_DELIVERY_LOCATION_SQL = f"WITH {_sql.FACT_CTE} SELECT order_id, delivery_address_state AS location FROM fact"

STRUCT_FIELDS_SQL = f"""SELECT activity, tier, location, t_stat, p_value FROM ({segments.SEGMENT_WELCH_TEST_SQL})"""

_MERCHANT_VALUES = """m.enabled, m.price_range, m.average_ticket, m.delivery_time, m.minimum_order_value, m.merchant_zip_code,
       m.merchant_city, m.merchant_state, m.merchant_country"""

DROP_QUALIFIED_COLUMN_SQL = f"""SELECT o.*, m.created_at, {_MERCHANT_VALUES}
FROM delivery_orders o LEFT JOIN merchants m ON o.merchant_id = m.id"""

JOIN_MERCHANTS_SQL = f"""SELECT o.*, m.created_at AS merchant_created_at, {_MERCHANT_VALUES}
FROM delivery_orders o LEFT JOIN merchants m ON o.merchant_id = m.id"""

JOIN_ASSIGNMENTS_SQL = """SELECT o.customer_id, o.* EXCLUDE (customer_id), a.is_target
FROM delivery_orders o LEFT JOIN ab_test_ref a ON o.customer_id = a.customer_id"""

JOIN_CONSUMERS_SQL = """SELECT o.customer_id, o.* EXCLUDE (customer_id), c.language, c.created_at AS consumer_created_at, c.active,
       c.customer_name AS consumer_customer_name, c.customer_phone_area, c.customer_phone_number
FROM delivery_orders o LEFT JOIN consumers c ON o.customer_id = c.customer_id"""

MATH_FUNCTIONS_SQL = f"""WITH {_sql.LABELS_CTE}, m AS (
  SELECT activity, tier, location, {_sql.arm_moments("order_total_amount")} FROM labels GROUP BY ALL
), e AS (SELECT *, CASE WHEN n1 >= 2 AND n2 >= 2 THEN v1 / n1 + v2 / n2 END AS s FROM m)
SELECT activity, tier, location, sqrt(s) AS se, s * s AS var_sum_squared, CASE WHEN s > 0 THEN abs(m1 - m2) / sqrt(s) END AS abs_t FROM e"""

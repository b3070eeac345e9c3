"""The order fact: orders joined to assignments, merchants and consumers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlytics import schemas
from armlytics.functions import sql_snippets as _sql
from armlytics.operators.common import utc_date

MERCHANT_COLUMNS = [
    "merchant_created_at", "enabled", "price_range", "average_ticket", "delivery_time",
    "minimum_order_value", "merchant_zip_code", "merchant_city", "merchant_state", "merchant_country",
]
CONSUMER_COLUMNS = [
    "language", "consumer_created_at", "active", "consumer_customer_name",
    "customer_phone_area", "customer_phone_number",
]
FACT_COLUMNS = [f.name for f in schemas.ORDERS.fields] + ["is_target"] + MERCHANT_COLUMNS + CONSUMER_COLUMNS


def join_assignments(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Tag each order with its customer's arm (left join; NULL when unassigned)."""
    return orders.join(assignments.select("customer_id", "is_target"), "customer_id", "left")


def merchant_dimension(merchants: DataFrame) -> DataFrame:
    """Merchant attributes keyed by ``id``, with ``created_at`` renamed to avoid a clash."""
    return merchants.withColumnRenamed("created_at", "merchant_created_at")


def consumer_dimension(consumers: DataFrame) -> DataFrame:
    """Consumer attributes keyed by ``customer_id``, clashing names prefixed with ``consumer_``."""
    return consumers.withColumnsRenamed(
        {"created_at": "consumer_created_at", "customer_name": "consumer_customer_name"}
    )


def customer_dimension(assignments: DataFrame, consumers: DataFrame) -> DataFrame:
    """Arm and consumer profile per customer: assignments full-outer-joined to consumers.

    A customer with k assignment rows and m profile rows gets k x m rows; one
    found on a single side gets NULLs for the other. Joining orders to this
    table once therefore equals joining them to assignments and then to
    consumers, and the customer-sized tables are combined before the orders
    are touched.
    """
    return assignments.select("customer_id", "is_target").join(
        consumer_dimension(consumers), "customer_id", "full")


def bucketed_customer_dimension(assignments: DataFrame, consumers: DataFrame, path: str,
                                buckets: int | None = None) -> DataFrame:
    """The customer dimension stored once at ``path`` as a table bucketed by ``customer_id``.

    A join on ``customer_id`` then reads the dimension already partitioned
    and shuffles only the other side, which is what repeated joins (one per
    micro-batch of a stream) want. ``buckets`` defaults to the session's
    shuffle partition count so that the other side's shuffle lines up.
    """
    spark = assignments.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"customer_dimension_{uuid.uuid4().hex[:12]}"
    customer_dimension(assignments, consumers).write.bucketBy(buckets, "customer_id") \
        .sortBy("customer_id").option("path", path).saveAsTable(name)
    return spark.table(name)


def enrich_orders(
    orders: DataFrame, assignments: DataFrame, merchants: DataFrame, consumers: DataFrame,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Every order row left-joined to its arm, merchant and consumer profile (39 columns).

    A key repeated in a dimension multiplies the order row; a NULL or
    unmatched key keeps one row with NULL dimension columns.

    Plan: orders are shuffled once on ``customer_id`` and meet the combined
    customer dimension in a single sort-merge join between two shuffle
    stages, the shape adaptive execution can split when one customer holds
    a large share of the orders. The fact's ``customer_id`` is a computed
    copy of the join key, so a later aggregate per customer shuffles its
    partial results instead of tying the join to one task per customer. Spark
    broadcasts the merchant table while its size in bytes allows it.
    ``customers`` may pass a prebuilt :func:`customer_dimension` (for
    instance a bucketed one).
    """
    m = merchant_dimension(merchants)
    customers = customer_dimension(assignments, consumers) if customers is None else customers
    fact = (
        orders.join(customers, "customer_id", "left")
        .join(m, F.col("merchant_id") == m["id"], "left")
        .drop(m["id"])
    )
    return fact.withColumn("customer_id", F.concat("customer_id", F.lit(""))).select(*FACT_COLUMNS)


def write_fact(fact: DataFrame, path: str, by_date: bool = False) -> DataFrame:
    """Write the fact as Parquet and return a DataFrame reading it back.

    Reading the written table cuts the join lineage, so later analyses scan
    the fact's columns instead of re-running the joins. With ``by_date`` the
    table is partitioned by the UTC ``order_date``, so a job that reads one
    day lists and scans only that day's folder.
    """
    if by_date:
        fact.withColumn("order_date", utc_date("order_created_at")) \
            .write.mode("errorifexists").partitionBy("order_date").parquet(path)
    else:
        fact.write.mode("errorifexists").parquet(path)
    return fact.sparkSession.read.parquet(path)


def unmatched_keys_report(
    orders: DataFrame, assignments: DataFrame, consumers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Count order rows with a NULL customer or no matching assignment, consumer or merchant.

    Each dimension contributes only its distinct keys, so no join multiplies
    the orders, and every order row is counted once.
    """
    ab_keys = assignments.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_has_ab", F.lit(True))
    c_keys = consumers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_has_consumer", F.lit(True))
    m_keys = merchants.select(F.col("id").alias("merchant_id")).where(F.col("merchant_id").isNotNull()) \
        .distinct().withColumn("_has_merchant", F.lit(True))
    flagged = (
        orders.select("customer_id", "merchant_id")
        .join(ab_keys, "customer_id", "left")
        .join(c_keys, "customer_id", "left")
        .join(m_keys, "merchant_id", "left")
    )
    return flagged.agg(
        F.count("*").alias("order_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_rows"),
        F.count_if(F.col("_has_ab").isNull()).alias("no_assignment_rows"),
        F.count_if(F.col("_has_consumer").isNull()).alias("no_consumer_rows"),
        F.count_if(F.col("_has_merchant").isNull()).alias("no_merchant_rows"),
    )


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table, one row per table."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- independent SQL statements of the same results (DuckDB, over views named like the inputs) --



ENRICH_ORDERS_SQL = f"WITH {_sql.FACT_CTE} SELECT * FROM fact"

UNMATCHED_KEYS_SQL = """
SELECT count(*) AS order_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows,
       count(*) FILTER (WHERE customer_id IS NULL
                        OR customer_id NOT IN (SELECT customer_id FROM ab_test_ref WHERE customer_id IS NOT NULL))
         AS no_assignment_rows,
       count(*) FILTER (WHERE customer_id IS NULL
                        OR customer_id NOT IN (SELECT customer_id FROM consumers WHERE customer_id IS NOT NULL))
         AS no_consumer_rows,
       count(*) FILTER (WHERE merchant_id NOT IN (SELECT id FROM merchants WHERE id IS NOT NULL)
                        OR merchant_id IS NULL) AS no_merchant_rows
FROM delivery_orders
"""

TABLE_SHAPES_SQL = """
SELECT 'delivery_orders' AS table_name, count(*) AS n_rows, 22 AS n_columns FROM delivery_orders
UNION ALL SELECT 'consumers', count(*), 7 FROM consumers
UNION ALL SELECT 'merchants', count(*), 11 FROM merchants
UNION ALL SELECT 'ab_test_ref', count(*), 2 FROM ab_test_ref
"""

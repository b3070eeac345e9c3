"""Data-quality checks on the raw exports: validation, duplicates and mismatches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlytics import CONTROL, TARGET, schemas
from armlytics.functions.items import garnish_amount, garnish_count, items_parse, items_value, parse_items
from armlytics.session import run_folder, stored
from armlytics.operators.common import AMOUNT, ARM, utc

ORDER_COLUMNS = [f.name for f in schemas.ORDERS.fields]
SPAN_START = utc(2018, 12, 1)
SPAN_END = utc(2019, 2, 1)

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"
_ICU_CHAR = "com.ibm.icu.lang.UCharacter"


def order_problems(orders: DataFrame, merchants: DataFrame,
                   span_start: datetime = SPAN_START, span_end: datetime = SPAN_END) -> DataFrame:
    """Every order row (repeats kept) with ``problems``: the sorted names of the rules it breaks.

    Rules: bad_items, no_amount, no_customer, nonpositive_amount, outside_span,
    repeated_order_id, schedule_mismatch, unknown_merchant. Repeated ids are
    found by counting the ``order_id`` column alone (combined map-side). Spark
    broadcasts the few repeated ids and the merchant ids while their size allows
    it, so that full order rows are not shuffled.
    """
    known = (
        merchants.select(F.col("id").alias("merchant_id")).where(F.col("merchant_id").isNotNull())
        .distinct().withColumn("_known_merchant", F.lit(True))
    )
    ts = F.col("order_created_at")
    amount = F.col(AMOUNT)
    rules: list[tuple[str, Column]] = [
        ("bad_items", ~items_parse("items")),
        ("no_amount", amount.isNull()),
        ("no_customer", F.col("customer_id").isNull()),
        ("nonpositive_amount", amount <= 0),
        ("outside_span", (ts < F.lit(span_start)) | (ts >= F.lit(span_end))),
        ("repeated_order_id", F.col("_id_rows").isNotNull()),
        ("schedule_mismatch",
         (F.col("order_scheduled") & F.col("order_scheduled_date").isNull())
         | (~F.col("order_scheduled") & F.col("order_scheduled_date").isNotNull())),
        ("unknown_merchant", F.col("_known_merchant").isNull()),
    ]
    repeated = (
        orders.groupBy("order_id").agg(F.count("*").alias("_id_rows")).where(F.col("_id_rows") > 1)
    )
    flagged = orders.join(known, "merchant_id", "left").join(repeated, "order_id", "left")
    problems = F.array_sort(F.array_compact(F.array(*(
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules
    ))))
    return flagged.select(*ORDER_COLUMNS, problems.alias("problems"))


def validate_orders(orders: DataFrame, merchants: DataFrame, clean_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Check every order row; write clean rows and quarantined rows with their problems.

    Returns order_id, order_created_at and problems for every row. The checked
    rows are written to the shared folder once, and both tables are read from there.
    """
    checked = order_problems(orders, merchants)
    if clean_path or quarantine_path:
        spark, stored = orders.sparkSession, run_folder(orders.sparkSession, "checked_orders")
        checked.write.parquet(stored)
        checked = spark.read.parquet(stored)
        ok = F.size("problems") == 0
        if clean_path:
            checked.where(ok).select(*ORDER_COLUMNS).write.mode("errorifexists").parquet(clean_path)
        if quarantine_path:
            checked.where(~ok).write.mode("errorifexists").parquet(quarantine_path)
    return checked.select("order_id", "order_created_at", "problems")


def normalized_label(label="is_target") -> Column:
    """Arm label with surrounding white space removed and lower-cased."""
    c = F.col(label) if isinstance(label, str) else label
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def upper_label(name: str) -> Column:
    """A code column, such as a state or platform, without surrounding white space and in upper case."""
    return F.upper(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def assignment_status(assignments: DataFrame) -> DataFrame:
    """One row per customer: n_rows, status (ok, conflict, missing) and the arm when ok."""
    lab = normalized_label(ARM)
    per = assignments.groupBy("customer_id").agg(
        F.count("*").alias("n_rows"),
        F.max(lab == TARGET).alias("_t"),
        F.max(lab == CONTROL).alias("_c"),
    )
    t = F.coalesce(F.col("_t"), F.lit(False))
    c = F.coalesce(F.col("_c"), F.lit(False))
    status = F.when(t & c, "conflict").when(t | c, "ok").otherwise("missing")
    arm = F.when(t & ~c, F.lit(TARGET)).when(c & ~t, F.lit(CONTROL))
    return per.select("customer_id", "n_rows", status.alias("status"), arm.alias("arm"))


def validate_assignments(assignments: DataFrame, clean_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Reduce assignments to one arm per customer; write ok customers and quarantine the rest."""
    status = assignment_status(assignments)
    if clean_path or quarantine_path:
        status = stored(status, "assignment-status")
        if clean_path:
            status.where(F.col("status") == "ok").select("customer_id", F.col("arm").alias(ARM)) \
                .write.mode("errorifexists").parquet(clean_path)
        if quarantine_path:
            status.where(F.col("status") != "ok").write.mode("errorifexists").parquet(quarantine_path)
    return status


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values on more than one row, with row count and number of distinct full rows.

    Two-level aggregation: exact copies collapse map-side first, so a key with
    very many copies never gathers its raw rows in one task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return per_row.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_distinct_rows"),
    ).where(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"),
        F.col("n_rows").cast("long"), F.col("n_distinct_rows").cast("long"),
    )


def dimension_key_check(consumers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Repeated keys of the consumer and merchant dimensions, which would multiply joined orders."""
    return repeated_keys(consumers, "customer_id", "consumers").unionByName(
        repeated_keys(merchants, "id", "merchants")
    )


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One copy of each distinct full order row; rows differing in any column are all kept."""
    return orders.dropDuplicates()


def name_key(name) -> Column:
    """A name reduced for comparison: trimmed of white space, Unicode NFC, case-folded."""
    c = F.col(name) if isinstance(name, str) else name
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    nfc = F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), trimmed, F.lit(False))
    folded = F.reflect(F.lit(_ICU_CHAR), F.lit("foldCase"), nfc, F.lit(True))
    return F.when(c.isNotNull(), F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), folded, F.lit(False)))


def plain_name(name) -> Column:
    """A place name without surrounding white space, in lower case and Unicode NFC; NULL stays NULL."""
    c = normalized_label(name)
    return F.when(c.isNotNull(), F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), c, F.lit(False)))


def customer_name_mismatch(fact: DataFrame) -> DataFrame:
    """Customers whose order name differs from their profile name beyond case, padding and accent form."""
    both = fact.where(F.col("customer_name").isNotNull() & F.col("consumer_customer_name").isNotNull())
    differ = both.where(name_key("customer_name") != name_key("consumer_customer_name"))
    return differ.groupBy("customer_id", "customer_name", "consumer_customer_name").agg(
        F.count("*").alias("n_rows")
    )


def order_items_flatten(orders: DataFrame) -> DataFrame:
    """One row per parsed item of every order row, with garnish count and value."""
    exploded = orders.select("order_id", F.posexplode(parse_items("items")).alias("_pos", "_item"))
    it = F.col("_item")
    return exploded.select(
        "order_id",
        (F.col("_pos") + 1).cast("int").alias("item_position"),
        it["name"].alias("name"),
        it["quantity"].alias("quantity"),
        it["unit_price"].alias("unit_price"),
        it["discount"].alias("discount"),
        it["external_id"].alias("external_id"),
        garnish_count(it).alias("garnish_count"),
        garnish_amount(it).alias("garnish_amount"),
    )


def round2_exact(x: Column) -> Column:
    """Round to 2 decimals from the double's exact binary value (ties to even).

    ``round`` rounds the shortest decimal form half-up (2.675 -> 2.68, though
    the stored value is just below 2.675); DecimalFormat, behind
    ``format_number``, rounds the exact value (2.675 -> 2.67).
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def items_total_mismatch(orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose stated total is NULL or differs from their items' value by more than ``tolerance``."""
    parsed = orders.select("order_id", AMOUNT, parse_items("items").alias("_items"))
    valued = parsed.where(F.size("_items") > 0).select(
        "order_id", AMOUNT, round2_exact(items_value(F.col("_items"))).alias("items_amount")
    )
    return valued.where(
        F.col(AMOUNT).isNull() | (F.abs(F.col(AMOUNT) - F.col("items_amount")) > tolerance)
    )


# -- independent SQL statements of the same results (DuckDB, over views named like the inputs) --

DIMENSION_KEY_CHECK_SQL = """
SELECT 'consumers' AS table_name, customer_id AS key_value, count(*) AS n_rows,
       count(DISTINCT (customer_id, language, created_at, active, customer_name, customer_phone_area,
                       customer_phone_number)) AS n_distinct_rows
FROM consumers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'merchants', id, count(*),
       count(DISTINCT (id, created_at, enabled, price_range, average_ticket, delivery_time, minimum_order_value,
                       merchant_zip_code, merchant_city, merchant_state, merchant_country))
FROM merchants GROUP BY id HAVING count(*) > 1
"""

DEDUPE_ORDERS_SQL = "SELECT DISTINCT * FROM delivery_orders"

VALIDATE_ASSIGNMENTS_SQL = """
WITH l AS (SELECT customer_id, lower(regexp_replace(is_target, '^\\s+|\\s+$', '', 'g')) AS lab FROM ab_test_ref),
g AS (
  SELECT customer_id, count(*) AS n_rows, coalesce(bool_or(lab = 'target'), false) AS t,
         coalesce(bool_or(lab = 'control'), false) AS c
  FROM l GROUP BY customer_id
)
SELECT customer_id, n_rows,
       CASE WHEN t AND c THEN 'conflict' WHEN t OR c THEN 'ok' ELSE 'missing' END AS status,
       CASE WHEN t AND NOT c THEN 'target' WHEN c AND NOT t THEN 'control' END AS arm
FROM g
"""

"""Merging new rows into keyed tables: latest orders, latest profiles, running customer metrics."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlytics import schemas
from armlytics.operators.common import AMOUNT, ARM, in_window, utc_date
from armlytics.sources.batches import read_batches, write_batch

ARRIVAL = "_arrival"
RUN = "_run"


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Add ``_arrival``: (file path, row index in the file), the order rows were exported in.

    Works on DataFrames read from Parquet files, whose hidden ``_metadata``
    column carries both values.
    """
    return df.withColumn(ARRIVAL, F.struct(F.col("_metadata.file_path").alias("f"),
                                           F.col("_metadata.row_index").alias("i")))


def latest_per_key(rows: DataFrame, key: list[str], order: Column, columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` for each key, as one partially aggregated ``max_by``.

    ``max_by`` combines map-side, so a key with very many versions is reduced
    in every task before the shuffle instead of gathered into one.
    """
    payload = F.struct(*columns)
    return rows.groupBy(*key).agg(F.max_by(payload, order).alias("_row")).select("_row.*")


ARRIVAL_TYPE = T.StructType([T.StructField("f", T.StringType()), T.StructField("i", T.LongType())])


def merge_latest(spark: SparkSession, new_rows: DataFrame, table_path: str, key: str,
                 schema: T.StructType, order: list[str]) -> DataFrame:
    """Merge ``new_rows`` into the table keyed by ``key``, and return its rows: those of greatest ``order``.

    Each run appends the rows of files that no run merged before, with the run's
    number and their place in the export. So later runs rank above earlier ones,
    whatever their files are called, and merging old files again changes nothing.
    """
    rows = new_rows if ARRIVAL in new_rows.columns else with_arrival_order(new_rows)
    merged = read_batches(spark, table_path, T.StructType([*schema.fields, T.StructField(ARRIVAL, ARRIVAL_TYPE), T.StructField(RUN, T.IntegerType())]))
    last = merged.agg(F.coalesce(F.max(RUN), F.lit(0))).first()[0]
    files = merged.select(F.col(f"{ARRIVAL}.f").alias("_file")).distinct()
    fresh = rows.join(files, F.col(f"{ARRIVAL}.f") == F.col("_file"), "left_anti")
    write_batch(fresh.select(*schema.fieldNames(), ARRIVAL), table_path, RUN, last + 1)
    return latest_per_key(spark.read.schema(merged.schema).parquet(table_path), [key], F.struct(*order), schema.fieldNames())


def upsert_orders_latest(spark: SparkSession, orders: DataFrame, table_path: str) -> DataFrame:
    """Merge order rows keyed by order_id; a later row (run, then file, then position) replaces an earlier one."""
    return merge_latest(spark, orders, table_path, "order_id", schemas.ORDERS, [RUN, ARRIVAL])


def upsert_consumers_latest(spark: SparkSession, consumers: DataFrame, table_path: str) -> DataFrame:
    """Merge profiles keyed by customer_id, keeping the most recently created version; ties go to the later row."""
    return merge_latest(spark, consumers, table_path, "customer_id", schemas.CONSUMERS, ["created_at", RUN, ARRIVAL])


MERGED_DATE = "merged_date"
DAILY_METRICS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField(ARM, T.StringType()),
    T.StructField("n_orders", T.LongType()),
    T.StructField("n_amounts", T.LongType()),
    T.StructField("total_spend", T.DoubleType()),
    T.StructField(MERGED_DATE, T.DateType()),
])


def running_customer_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """Orders, spend and mean ticket per (customer, arm) over all days merged so far; NULLs are key values."""
    totals = read_batches(spark, table_path, DAILY_METRICS).groupBy("customer_id", ARM).agg(*(F.sum(c).alias(c) for c in ("n_orders", "n_amounts", "total_spend")))
    return totals.withColumn("avg_ticket", F.when(F.col("n_amounts") > 0, F.col("total_spend") / F.col("n_amounts")))


def processed_dates(spark: SparkSession, table_path: str) -> set[date]:
    """Dates already merged into an incremental metrics table."""
    return {r[0] for r in read_batches(spark, table_path, DAILY_METRICS).select(MERGED_DATE).distinct().collect()}


def merge_customer_metrics_day(spark: SparkSession, fact: DataFrame, day: date, table_path: str) -> None:
    """Add one UTC day of fact rows to the metrics table, as that day's counts and sums per customer and arm.

    A day merged again replaces itself.
    """
    if "order_date" in fact.columns:
        # A fact partitioned by day: only that day's folder is read.
        rows = fact.where(F.col("order_date") == F.lit(day))
    else:
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        rows = fact.where(in_window("order_created_at", start, start + timedelta(days=1)))
    daily = rows.groupBy("customer_id", ARM).agg(
        F.count("*").alias("n_orders"), F.count(AMOUNT).alias("n_amounts"), F.sum(AMOUNT).alias("total_spend"),
    )
    write_batch(daily, table_path, MERGED_DATE, day)


def incremental_customer_metrics(spark: SparkSession, fact: DataFrame, table_path: str,
                                 days: list[date] | None = None) -> DataFrame:
    """Merge every day of the fact not yet in the table, one day per merge, and return the running metrics.

    ``days`` defaults to the distinct UTC dates present in the fact (a list
    of calendar dates, small by construction).
    """
    if days is None:
        day_col = F.col("order_date") if "order_date" in fact.columns else utc_date("order_created_at")
        days = sorted(r[0] for r in fact.select(day_col.alias("d")).distinct().collect())
    done = processed_dates(spark, table_path)
    for day in days:
        if day not in done:
            merge_customer_metrics_day(spark, fact, day, table_path)
    return running_customer_metrics(spark, table_path)

"""Continuous versions of the order fact and the arm monitoring metrics.

Orders arrive as Parquet files in a folder. Each job is a Structured
Streaming query whose progress and state live in a checkpoint folder, so a
restarted job resumes where it stopped:

* appends go through the file sink, whose commit log makes every micro-batch
  exactly-once;
* running aggregates and the order upsert write each micro-batch's rows to a
  partition named by its id, which a replay after a failure replaces; readers
  take each key's latest row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from armlytics import schemas
from armlytics.functions.items import items_parse
from armlytics.operators import enrich, segments
from armlytics.operators.common import AMOUNT, ARM
from armlytics.operators.upsert import ARRIVAL, ARRIVAL_TYPE, latest_per_key
from armlytics.sources.batches import read_batches, write_batch

BATCH = "_batch"
_ARM = T.StructField(ARM, T.StringType())
_COUNT_AND_REVENUE = [T.StructField("orders", T.LongType()), T.StructField("revenue", T.DoubleType())]
# What each running aggregate writes.
ARM_TOTALS = T.StructType([_ARM, *_COUNT_AND_REVENUE])
ARM_CUSTOMERS = T.StructType([_ARM, T.StructField("customers", T.LongType())])
ARM_CONVERTERS = T.StructType([_ARM, T.StructField("ordering_customers", T.LongType())])
HOURLY_ORDERS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()), _ARM, *_COUNT_AND_REVENUE])
SEGMENT_MOMENTS = T.StructType([
    *(T.StructField(k, T.StringType()) for k in segments.SEGMENT_KEYS), _ARM,
    T.StructField("n", T.LongType()), T.StructField("mean", T.DoubleType()), T.StructField("var", T.DoubleType()),
])


#: Files of about this many bytes in all make up a micro-batch. Each one reads the static tables and
#: commits all partitions of the state anew, so a backlog of many files must not become as many micro-batches.
MICRO_BATCH_SIZE = 16 << 30


def order_stream(spark: SparkSession, source: str, base_path: str | None = None,
                 batch_size: int = MICRO_BATCH_SIZE) -> DataFrame:
    """Orders read as a stream from Parquet files at ``source`` (a folder or a glob).

    Files are taken oldest first, about ``batch_size`` bytes of them per micro-batch, and
    each row carries ``_arrival`` (file path, row index) for ordering.
    """
    reader = spark.readStream.schema(schemas.ORDERS).option("maxBytesPerTrigger", batch_size)
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.parquet(source)
    return df.withColumn(ARRIVAL, F.struct(F.col("_metadata.file_path").alias("f"),
                                           F.col("_metadata.row_index").alias("i")))


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def is_valid_order() -> Column:
    """Rows that can enter the analysis: a customer, an amount and parseable items."""
    return F.col("customer_id").isNotNull() & F.col(AMOUNT).isNotNull() & items_parse("items")


def row_digest(cols: list[str]) -> Column:
    """SHA-256 of a row's values; NULLs, empty strings and values in every column stay distinct.

    Timestamps count with all their microseconds.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*cols), options), 256)


def ingest_orders_stream(orders: DataFrame, valid_path: str, quarantine_path: str, checkpoint_dir: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Drop exact repeats, append valid rows to ``valid_path`` and the rest to ``quarantine_path``.

    Repeats are found with streaming deduplication on a SHA-256 digest of
    all 22 columns: the state store keeps 64 characters per distinct row instead of
    the row itself (items text included), with no time bound, so late copies
    are still caught and nothing valid is ever dropped. The first copy seen is
    the one written. Each output is its own file-sink query with its own
    checkpoint, and keeps state for its own rows only: copies are all valid or
    all invalid.
    """
    cols = [f.name for f in schemas.ORDERS.fields]
    valid = is_valid_order()
    queries = []
    for name, cond, path in (("valid", valid, valid_path), ("quarantine", ~valid, quarantine_path)):
        unique = orders.select(*cols).where(cond).withColumn("_row_digest", row_digest(cols)) \
            .dropDuplicates(["_row_digest"]).drop("_row_digest")
        w = (unique.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint_dir}/{name}").outputMode("append"))
        queries.append(_run(w, available_now))
    return queries


def _static_customers(assignments: DataFrame, consumers: DataFrame, dimension_dir: str | None):
    """The customer dimension for stream-static joins: built once per run and bucketed by
    customer when a folder is given, so micro-batches shuffle only their own rows."""
    if dimension_dir is None:
        return None
    return enrich.bucketed_customer_dimension(assignments, consumers, f"{dimension_dir}/{uuid.uuid4().hex}")


def enrich_orders_stream(orders: DataFrame, assignments: DataFrame, merchants: DataFrame,
                         consumers: DataFrame, fact_path: str, checkpoint_dir: str,
                         available_now: bool = True, dimension_dir: str | None = None) -> StreamingQuery:
    """Append the streamed orders, joined to the static dimensions, to a fact table.

    With ``dimension_dir`` the customer dimension is materialised there once,
    bucketed by customer, instead of being rebuilt for every micro-batch.
    """
    cols = [f.name for f in schemas.ORDERS.fields]
    customers = _static_customers(assignments, consumers, dimension_dir)
    fact = enrich.enrich_orders(orders.select(*cols), assignments, merchants, consumers, customers)
    w = (fact.writeStream.format("parquet").option("path", fact_path)
         .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(w, available_now)


def batch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that keeps each micro-batch in a partition of its own."""
    return lambda batch, batch_id: write_batch(batch, path, BATCH, batch_id)


def latest_results(spark: SparkSession, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The last row written for each ``key`` (NULLs are values) of a running aggregate."""
    batches = read_batches(spark, path, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    return latest_per_key(batches, key, F.col(BATCH), schema.fieldNames())


def _running_query(df: DataFrame, path: str, checkpoint_dir: str, mode: str, available_now: bool) -> StreamingQuery:
    return _run(df.writeStream.outputMode(mode).foreachBatch(batch_sink(path)).option("checkpointLocation", checkpoint_dir), available_now)


def arm_kpis_stream(orders: DataFrame, assignments: DataFrame, out_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> list[StreamingQuery]:
    """Running orders, revenue and distinct customers per arm label, as two stateful queries.

    One keeps per-label order count and revenue; the other deduplicates
    (label, customer) pairs in the state store and counts them per label.
    Each writes its complete per-label result (a handful of rows) after every
    micro-batch, so the work per micro-batch follows the new rows, not the
    history. :func:`arm_kpis_result` joins the two current results.
    """
    joined = enrich.join_assignments(orders, assignments)
    totals = joined.groupBy(ARM).agg(
        F.count("*").alias("orders"), F.sum(AMOUNT).alias("revenue"))
    customers = joined.dropDuplicates([ARM, "customer_id"]).groupBy(ARM).agg(
        F.count("customer_id").alias("customers"))
    return [
        _running_query(totals, f"{out_dir}/totals", f"{checkpoint_dir}/totals", "complete", available_now),
        _running_query(customers, f"{out_dir}/customers", f"{checkpoint_dir}/customers", "complete",
                        available_now),
    ]


def arm_kpis_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-label orders, distinct customers and revenue from :func:`arm_kpis_stream`'s tables."""
    totals, customers = (latest_results(spark, f"{out_dir}/{name}", schema, [ARM]) for name, schema in (("totals", ARM_TOTALS), ("customers", ARM_CUSTOMERS)))
    joined = totals.join(customers, totals[ARM].eqNullSafe(customers[ARM]), "left")
    return joined.select(
        totals[ARM], totals["orders"].cast("long").alias("orders"),
        F.coalesce(customers["customers"], F.lit(0)).cast("long").alias("customers"), totals["revenue"],
    )


def hourly_arm_orders_stream(orders: DataFrame, assignments: DataFrame, table_path: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Orders and revenue per UTC hour of creation and arm label; late rows still update their hour."""
    joined = enrich.join_assignments(orders, assignments)
    hourly = joined.groupBy(F.window("order_created_at", "1 hour").alias("w"), ARM).agg(
        F.count("*").alias("orders"), F.sum(AMOUNT).alias("revenue"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), ARM, "orders", "revenue")
    return _running_query(hourly, table_path, checkpoint_dir, "update", available_now)


def watermarked_hourly_orders_stream(orders: DataFrame, assignments: DataFrame, out_path: str,
                                     checkpoint_dir: str, lateness: str = "2 hours",
                                     available_now: bool = True) -> StreamingQuery:
    """Hourly orders per arm emitted once final: an hour is written when the watermark
    (latest creation time seen minus ``lateness``) passes its end, and rows older than the
    watermark are dropped. Appends are exactly-once through the file sink."""
    joined = enrich.join_assignments(orders.withWatermark("order_created_at", lateness), assignments)
    hourly = joined.groupBy(F.window("order_created_at", "1 hour").alias("w"), ARM).agg(
        F.count("*").alias("orders"), F.sum(AMOUNT).alias("revenue"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), ARM, "orders", "revenue")
    w = (hourly.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(w, available_now)


def conversion_stream(orders: DataFrame, assignments: DataFrame, table_path: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running count of distinct ordering (customer, label) pairs per label.

    Pairs are deduplicated in the state store and counted per label;
    :func:`conversion_from_counts` divides by the static assignment totals.
    """
    pairs = enrich.join_assignments(orders.select("customer_id"), assignments) \
        .where(F.col(ARM).isNotNull()).dropDuplicates(["customer_id", ARM])
    counts = pairs.groupBy(ARM).agg(F.count("*").alias("ordering_customers"))
    return _running_query(counts, table_path, checkpoint_dir, "complete", available_now)


def conversion_from_counts(counts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Conversion per assignment label (NULL included) from streamed ordering counts."""
    totals = assignments.groupBy(ARM).agg(F.count("*").alias("total_customers"))
    joined = totals.join(counts, totals[ARM].eqNullSafe(counts[ARM]), "left").select(
        totals[ARM], "total_customers",
        F.when(totals[ARM].isNull(), F.lit(0)).otherwise(F.coalesce(counts["ordering_customers"], F.lit(0)))
        .cast("long").alias("ordering_customers"),
    )
    return joined.withColumn("conversion_rate", F.col("ordering_customers") / F.col("total_customers"))


def upsert_orders_stream(orders: DataFrame, log_path: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Merge the order stream into a table keyed by order_id, merging on read.

    Each micro-batch keeps its last row per order (file, then position) and
    appends only those rows, with their arrival position, to a log
    partitioned by micro-batch id, so a micro-batch costs what it brings, not
    the size of the table. :func:`latest_orders` takes each order's last row
    over the log by arrival position, so the result does not depend on the
    order in which files were picked up. Replaying a micro-batch replaces its
    partition.
    """
    cols = [f.name for f in schemas.ORDERS.fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, ["order_id"], F.col(ARRIVAL), cols + [ARRIVAL])
        write_batch(latest, log_path, BATCH, batch_id)

    w = orders.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _run(w, available_now)


def latest_orders(spark: SparkSession, log_path: str) -> DataFrame:
    """The keyed orders table of :func:`upsert_orders_stream`: each order's last row by arrival position."""
    log = read_batches(spark, log_path, T.StructType([*schemas.ORDERS.fields, T.StructField(ARRIVAL, ARRIVAL_TYPE), T.StructField(BATCH, T.LongType())]))
    return latest_per_key(log, ["order_id"], F.col(ARRIVAL), schemas.ORDERS.fieldNames())


def segment_moments_stream(orders: DataFrame, assignments: DataFrame, merchants: DataFrame,
                           consumers: DataFrame, table_path: str, checkpoint_dir: str,
                           available_now: bool = True, dimension_dir: str | None = None) -> StreamingQuery:
    """Running count, mean and sample variance of order amount per segment and arm."""
    cols = [f.name for f in schemas.ORDERS.fields]
    customers = _static_customers(assignments, consumers, dimension_dir)
    fact = enrich.enrich_orders(orders.select(*cols), assignments, merchants, consumers, customers)
    moments = segments.segment_arm_moments(segments.segment_labels(fact))
    return _running_query(moments, table_path, checkpoint_dir,
                           "update", available_now)

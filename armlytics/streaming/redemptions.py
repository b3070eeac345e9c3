"""Coupon uses matched to their orders while both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from armlytics import schemas
from armlytics.operators.common import AMOUNT
from armlytics.streaming.streams import MICRO_BATCH_SIZE

#: A coupon use with the customer and amount of its order.
MATCH = T.StructType([*schemas.COUPON_REDEMPTIONS.fields, schemas.ORDERS["customer_id"], schemas.ORDERS[AMOUNT]])


def file_stream(spark: SparkSession, source: str, table: str, batch_size: int = MICRO_BATCH_SIZE) -> DataFrame:
    """A table's Parquet files at ``source`` (a folder or a glob) as a stream, about ``batch_size`` bytes of them in each micro-batch."""
    return spark.readStream.schema(schemas.INPUTS[table]).option("maxBytesPerTrigger", batch_size).parquet(source)


def redeemed_orders_stream(redemptions: DataFrame, orders: DataFrame, table_path: str, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append every coupon use with its order's customer and amount to ``table_path``, once both have arrived.

    Either side may come first, by any delay, so the state store keeps both for
    good: distinct uses, and of the orders only id, customer and amount. Repeated
    rows are dropped before the join. An order that arrives again with another
    amount gives another row. The file sink commits each micro-batch once, and a
    restart goes on from the checkpoint.
    """
    uses = redemptions.select(*schemas.COUPON_REDEMPTIONS.fieldNames()).dropDuplicates()
    values = orders.select("order_id", "customer_id", AMOUNT).dropDuplicates()
    writer = uses.join(values, "order_id").select(*MATCH.fieldNames()).writeStream.format("parquet").option("path", table_path) \
        .option("checkpointLocation", checkpoint_dir).outputMode("append")
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# -- an independent SQL statement of the final table (DuckDB, over views named like the inputs) --

REDEEMED_ORDERS_SQL = """SELECT r.*, o.customer_id, o.order_total_amount
FROM (SELECT DISTINCT * FROM coupon_redemptions) r
JOIN (SELECT DISTINCT order_id, customer_id, order_total_amount FROM delivery_orders) o ON r.order_id = o.order_id"""

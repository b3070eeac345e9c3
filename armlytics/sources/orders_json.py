"""Loading the order export: gzip JSON lines with a nested item list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armlytics import schemas
from armlytics.functions.items import parse_items

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_orders_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines orders with the declared schema.

    ``items`` is declared as text: whether the exporter wrote the list as a
    JSON array or as an encoded string, the field keeps its JSON text, and
    :func:`armlytics.functions.items.parse_items` parses it.
    """
    return spark.read.schema(schemas.ORDERS).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def write_orders_json(df: DataFrame, path: str) -> None:
    """Write orders as gzip JSON lines, the way the platform exports them."""
    df.write.mode("errorifexists").option("compression", "gzip") \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("ignoreNullFields", "false").json(path)


def ingest_orders_json(spark: SparkSession, json_path: str, table_path: str) -> DataFrame:
    """Store the JSON order export as a Parquet table with the items parsed into ``parsed_items``."""
    orders = read_orders_json(spark, json_path)
    orders.withColumn("parsed_items", parse_items("items")).write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)

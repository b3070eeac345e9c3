"""Reading the experiment's input tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from armlytics import schemas


class Inputs(NamedTuple):
    """The four inputs of one experiment analysis."""

    orders: DataFrame
    consumers: DataFrame
    merchants: DataFrame
    assignments: DataFrame


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with its declared schema.

    A declared schema keeps ids as strings and spares a footer scan; Catalyst
    still prunes columns and pushes filters into the Parquet reader.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{base_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    """Read orders, consumers, merchants and assignments from one folder."""
    return Inputs(
        orders=read_table(spark, base_dir, "delivery_orders"),
        consumers=read_table(spark, base_dir, "consumers"),
        merchants=read_table(spark, base_dir, "merchants"),
        assignments=read_table(spark, base_dir, "ab_test_ref"),
    )


def catalog_inputs(spark: SparkSession, orders: str, consumers: str, merchants: str, assignments: str) -> Inputs:
    """The four inputs as catalog tables, each by its qualified name."""
    return Inputs(*(spark.table(name) for name in (orders, consumers, merchants, assignments)))


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog by its qualified name."""
    return spark.table(name)


def register_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` and register it in the catalog as ``name``.

    Compressed text exports are not splittable; converting them to Parquet
    once lets every later scan run in parallel with column pruning.
    """
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)

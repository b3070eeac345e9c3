"""Tables that grow by whole batches, each in a partition of its own.

Writing a batch again replaces it, so a job that stopped halfway can simply run
again. Nothing is merged on writing, which therefore costs what the batch brings;
readers take each key's latest row, or sums, over all batches.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, path: str, column: str, value: int | date) -> None:
    """Write ``df`` as the partition ``column=value`` of the table at ``path``, in place of an earlier try."""
    df.withColumn(column, F.lit(value)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches at ``path``; ``schema`` ends with the partition column. A table that does not exist yet is created empty."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(schema.fieldNames()[-1]).parquet(path)
    return spark.read.schema(schema).parquet(path)

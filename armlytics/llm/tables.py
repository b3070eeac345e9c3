"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from armlytics.session import run_folder


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The copy survives lost executors, cuts the lineage, and carries no
    partitioning, so that a later join deals its rows anew and Spark can split
    a hot key.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key written as text, modulo ``divisor``: a split that never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def sampled(key: str, share: float) -> Column:
    """True for about ``share`` of the keys, the same ones on each run."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(min(1.0, share) * 1_000_000)


def keep_where(df: DataFrame, wanted: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows for which ``wanted`` is true, with all their columns and without a shuffle."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(batch), pa.bool_()))

    return df.mapInArrow(select, df.schema)

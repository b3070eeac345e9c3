"""Mixing sources to target token weights by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Of all
rates up to ``MAX_REPEATS`` that give a source its target in words, those closest
in entropy to taking every document once have the form ``exp(b * size)``, cut off
at the limit. Newton's method on the convex dual finds ``b`` for each source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from armlytics.llm.tables import materialise
from armlytics.llm.text import VISIBLE, Words, chunks, text_column

#: No source, and no document, is taken more often than this.
MAX_REPEATS = 3


def document_sizes(documents: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: the number of words between white space; 0 for NULL."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [Words(data, borders, VISIBLE).counts for _, _, data, borders in chunks(text_column(batch))]
            size = np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "source": batch.column("source"), "size": size})

    fields = documents.select("doc_id", "source").schema
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return documents.select("doc_id", "source", "text").mapInArrow(count, f"{kinds}, size long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, documents, source_size, target)`` with one row a source.

    Sources in code-point order, NULL last, weigh 1, 2, 3, repeating. The
    targets share the size of the whole corpus by weight, but none exceeds
    ``max_repeats`` times its source; what is cut off is shared among the
    others in the same way. The windows span one row a source.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn("most", max_repeats * F.col("source_size"))
    # Sources that reach their limit come first when sorted by limit per weight.
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levelled = weighed.withColumn("level", left / weight_left).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(level * F.col("weight"))
    return levelled.select("source", "documents", "source_size", target.alias("target"))


def solve_tilt(size: np.ndarray, documents: np.ndarray, target: float, tolerance: float = 1e-9, max_steps: int = 200) -> float:
    """The ``b`` for which rates of ``exp(b * size)``, at most ``MAX_REPEATS``, add up to ``target`` words.

    Newton's steps are halved into the bracket found so far when they leave it.
    Raises an error if they don't converge.
    """
    if target >= MAX_REPEATS * (size * documents).sum() * (1 - 1e-12):
        return np.inf
    b, low, high, limit = 0.0, -np.inf, np.inf, np.log(MAX_REPEATS)
    for _ in range(max_steps):
        rate = np.exp(np.minimum(b * size, limit))
        missing = target - (documents * size * rate).sum()
        if abs(missing) <= tolerance * target:
            return b
        low, high = (b, high) if missing > 0 else (low, b)
        slope = (documents * size**2 * rate)[b * size < limit].sum()
        b += missing / slope if slope > 0 else np.copysign(np.inf, missing)
        if not low < b < high or np.isinf(b):
            if np.isinf(low):
                b = 2 * high - 1 / size.max()
            elif np.isinf(high):
                b = 2 * low + 1 / size.max()
            else:
                b = (low + high) / 2
    raise ArithmeticError(f"the rates did not converge in {max_steps} steps")


def balance_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``b``: a document's rate is ``exp(b * size)``, at most ``MAX_REPEATS``.

    Documents of one length share a rate, so a source is solved from its
    distinct lengths, which are few. Sources without words get a ``b`` of 0.
    """
    lengths = sizes.where("size > 0").groupBy("owner", "size").agg(F.count("*").alias("n"))
    known = lengths.join(F.broadcast(targets), F.col("owner").eqNullSafe(F.col("source"))).select("source", "size", "n", "target")

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        b = solve_tilt(group["size"].to_numpy(np.float64), group["n"].to_numpy(np.float64), group["target"].iloc[0])
        return group[["source"]].head(1).assign(b=b)

    kind = targets.schema["source"].dataType.simpleString()
    solved = known.groupBy("source").applyInPandas(solve, f"source {kind}, b double").withColumnRenamed("source", "solved")
    return targets.join(solved, F.col("source").eqNullSafe(F.col("solved")), "left").select(*targets.columns, F.coalesce("b", F.lit(0.0)).alias("b"))


def _rates(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The size of each document with its source as ``owner``, and the targets and ``b`` of each source."""
    sizes = materialise(document_sizes(documents), "sizes").withColumnRenamed("source", "owner")
    targets = materialise(source_targets(sizes.withColumnRenamed("owner", "source")), "targets")
    return sizes, materialise(balance_rates(sizes, targets), "rates")


def take_copies(documents: DataFrame) -> DataFrame:
    """The mix itself: rows of ``documents(source, text)`` repeated or left out, with all their columns.

    Each task rounds rates to whole copies as it reads, and carries what this
    adds to or takes from a source on to the source's next document. So whole
    texts are never shuffled, and every source ends near its target. A document
    without words adds none; it keeps one copy.
    """
    tilts = {r["source"]: r["b"] for r in _rates(documents)[1].select("source", "b").collect()}

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owed = dict.fromkeys(tilts, 0.0)
        for batch in batches:
            parts = [Words(data, borders, VISIBLE).counts for _, _, data, borders in chunks(text_column(batch))]
            copies = []
            for size, source in zip(np.concatenate([np.empty(0, np.int64), *parts]).tolist(), batch["source"].to_pylist(), strict=True):
                rate = np.exp(min(tilts[source] * size, np.log(MAX_REPEATS))) if size else 1.0
                whole = int(round(rate, 12))
                owed[source] += (rate - whole) * size
                more = whole < MAX_REPEATS and size > 0 and owed[source] >= size / 2
                owed[source] -= size * more
                copies.append(whole + more)
            yield batch.take(pa.array(np.repeat(np.arange(batch.num_rows), copies)))

    return documents.mapInArrow(take, documents.schema)


def round_to_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for a group of rates, carrying what rounding adds or drops to the next smaller document."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True])
    copies, owed = [], 0.0
    for size, rate in zip(group["size"], group["rate"], strict=True):
        whole = int(rate)
        owed += (rate - whole) * size
        more = rate > whole and owed >= size / 2
        owed -= size * more
        copies.append(whole + more)
    return group.assign(copies=np.array(copies, np.int64))[["doc_id", "size", "source_size", "target", "copies"]]


def mix_sources(documents: DataFrame, group_size: int = 4096) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)`` for ``documents(doc_id, source, text)``.

    Documents are rounded in groups of about ``group_size``, so that a large
    source is spread over many tasks. Documents of size 0 add no words; they
    keep one copy. The same input always gives the same copies.
    """
    sizes, rates = _rates(documents)
    rate = F.least(F.lit(float(MAX_REPEATS)), F.exp(F.col("b") * F.col("size")))
    spread = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.ceil(F.col("documents") / group_size)))
    rated = sizes.join(F.broadcast(rates), F.col("owner").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", "source", F.when(F.col("size") > 0, F.round(rate, 12)).otherwise(1.0).alias("rate"), spread.alias("part")
    )
    kind = sizes.schema["doc_id"].dataType.simpleString()
    return rated.groupBy("source", "part").applyInPandas(
        round_to_copies, f"doc_id {kind}, size long, source_size long, target double, copies long"
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")

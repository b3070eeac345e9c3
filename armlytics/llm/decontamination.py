"""Benchmark passages in documents, found by winnowing.

Of each few neighbouring word n-grams, the one with the least hash is kept. Two
texts that share a long enough stretch of words choose the same n-gram in it, so
joining what was chosen misses none. Every hit carries the words around it, which
show how far the stretch reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from armlytics.llm.tables import materialise
from armlytics.llm.text import WORD, Words, chunks, mix64, signed, text_column

#: Shared stretches of this many words count; a benchmark item with fewer words counts as a whole.
SPAN_WORDS = 10
#: Words in an n-gram, unless the stretch itself has fewer.
GRAM_WORDS = 5
#: Slots of the filter that spares most documents the join. Its size is fixed, whatever the benchmark.
FILTER_SLOTS = 1 << 22


def winnow(words: np.ndarray, ends: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the n-grams chosen from each ``span`` consecutive words.

    ``words`` are the word hashes of several texts, and ``ends`` says for each
    word where its text ends.
    """
    size = min(GRAM_WORDS, span)
    padded = np.concatenate((words, np.zeros(span, np.uint64)))
    grams = np.zeros(len(padded) - size + 1, np.uint64)
    for j in range(size):
        grams = mix64(grams + padded[j : j + len(grams)])
    starts = np.flatnonzero(np.arange(len(words)) + span <= ends)
    chosen, least = starts, grams[starts]
    for j in range(1, span - size + 1):
        lower = grams[starts + j] <= least
        chosen, least = np.where(lower, starts + j, chosen), np.where(lower, grams[starts + j], least)
    places = np.unique(chosen)
    return places, mix64(grams[places] + np.uint64(span))


def _reach(span: int) -> int:
    """How many words a shared stretch can reach before the n-gram chosen in it."""
    return span - min(GRAM_WORDS, span)


def _marks(words: np.ndarray, cuts: np.ndarray, span: int, outside: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, place in it, hash)`` of the chosen n-grams, and the words that a shared stretch around each can hold."""
    counts = np.diff(cuts)
    starts, ends = np.repeat(cuts[:-1], counts), np.repeat(cuts[1:], counts)
    places, hashes = winnow(words, ends, span)
    if wanted is not None:
        found = wanted[hashes % np.uint64(FILTER_SLOTS)]
        places, hashes = places[found], hashes[found]
    around = places[:, None] + np.arange(-_reach(span), span)
    inside = (around >= starts[places][:, None]) & (around < ends[places][:, None])
    near = np.where(inside, words[np.clip(around, 0, max(0, len(words) - 1))], np.uint64(outside)) if len(places) else np.empty((0, around.shape[1]), np.uint64)
    text = np.searchsorted(cuts, places, "right") - 1
    return text, places - cuts[text], hashes, near


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(signed(np.ascontiguousarray(values).ravel())))


def benchmark_marks(benchmark: DataFrame) -> DataFrame:
    """``(item_id, span, hash, near)``: the n-grams chosen from ``benchmark(item_id, text)`` with the words around them."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, borders in chunks(text_column(batch)):
                words = Words(data, borders, WORD)
                spans = np.minimum(words.counts, SPAN_WORDS)
                for span in np.unique(spans[spans > 0]):
                    text, _, hashes, near = _marks(words.hashes(), words.cuts, int(span), outside=1)
                    own = spans[text] == span
                    yield pa.record_batch({
                        "item_id": batch["item_id"].take(pa.array(row + text[own])),
                        "span": np.full(own.sum(), span, np.int64), "hash": signed(hashes[own]), "near": _lists(near[own]),
                    })

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(mark, f"item_id {kind}, span long, hash long, near array<long>")


def document_marks(documents: DataFrame, spans: list[int], wanted: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, marks)`` for each of ``documents(doc_id, text)``, with the chosen n-grams that the filter lets pass."""
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            for row, end, data, borders in chunks(text_column(batch)):
                words = Words(data, borders, WORD)
                marks: list[list[dict]] = [[] for _ in range(end - row)]
                for span in spans:
                    for text, place, value, near in zip(*_marks(words.hashes(), words.cuts, span, 0, known), strict=True):
                        marks[text].append({"span": span, "place": place, "hash": value.view(np.int64), "near": near.view(np.int64)})
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(row, end - row), "n_words": words.counts.astype(np.int64), "marks": pa.array(marks, kinds)})

    kinds = pa.list_(pa.struct({"span": pa.int64(), "place": pa.int64(), "hash": pa.int64(), "near": pa.list_(pa.int64())}))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        mark, f"doc_id {kind}, n_words long, marks array<struct<span: long, place: long, hash: long, near: array<long>>>"
    )


def _shared_stretches(met: DataFrame) -> DataFrame:
    """``(row, item_id, first, last)`` for each stretch of ``span`` words that is equal on both sides of ``met``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["span"].to_numpy()
            for span in np.unique(spans):
                rows = np.flatnonzero(spans == span)
                own = batch.take(pa.array(rows))
                equal = np.equal(*(own[side].flatten().to_numpy().reshape(len(rows), -1) for side in ("near", "item_near")))
                whole = np.lib.stride_tricks.sliding_window_view(equal, span, axis=1).all(axis=2)
                at, offset = np.nonzero(whole)
                first = own["place"].to_numpy()[at] - _reach(span) + offset
                yield pa.record_batch({"row": own["row"].take(pa.array(at)), "item_id": own["item_id"].take(pa.array(at)), "first": first, "last": first + span - 1})

    kind = met.schema["item_id"].dataType.simpleString()
    return met.select("row", "item_id", "span", "place", "near", "item_near").mapInArrow(compare, f"row long, item_id {kind}, first long, last long")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, stretches, items)``: what each of ``documents(doc_id, text)`` shares with ``benchmark(item_id, text)``.

    ``stretches`` are the first and last word, counted from 0, of the longest
    runs covered by shared passages of ``SPAN_WORDS`` words (or by whole shorter
    items), in order; ``items`` the distinct ids of the items they come from.
    Case in A-Z is ignored, as is all between words. Both lists are empty without
    a hit, for NULL or wordless text, and if there is no benchmark. Items without
    an id count as hits but are not listed. A repeated document has a row for each copy.
    """
    items = materialise(benchmark_marks(benchmark), "benchmark-marks")
    spans = [r["span"] for r in items.select("span").distinct().orderBy("span").collect()]
    wanted = np.zeros(FILTER_SLOTS, bool)
    # Unsigned remainder of the hash, as the executors take it.
    slot = F.col("hash").bitwiseAND(FILTER_SLOTS - 1)
    wanted[items.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    marked = materialise(document_marks(documents, spans, wanted).withColumn("row", F.monotonically_increasing_id()), "document-marks")
    places = marked.select("row", F.inline("marks"))
    met = places.join(items.withColumnRenamed("near", "item_near"), ["hash", "span"])
    found = materialise(_shared_stretches(met).distinct(), "shared-stretches")
    by_place = Window.partitionBy("row").orderBy("first", "last")
    before = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    runs = found.select("row", "first", "last").distinct().withColumn("new", F.coalesce((F.col("first") > before + 1).cast("int"), F.lit(1)))
    runs = runs.withColumn("run", F.sum("new").over(by_place)).groupBy("row", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    stretches = runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("stretches"))
    origins = found.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return marked.select("row", "doc_id", "n_words").join(stretches, "row", "left").join(origins, "row", "left").select(
        "doc_id", "n_words", *(F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in (
            ("stretches", "array<struct<first: long, last: long>>"), ("items", origins.schema["items"].dataType.simpleString())))
    )


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and which items they come from."""
    leaks = find_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    n_hit = F.aggregate("stretches", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return leaks.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.size("stretches") > 0).alias("contaminated"),
    )

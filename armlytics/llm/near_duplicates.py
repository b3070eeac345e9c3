"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is the bag of its five-word shingles, weighted by count and rarity.
Improved consistent weighted sampling draws samples that two documents share
with a chance equal to their weighted Jaccard similarity; least hashes do the
same for the plain similarity. Documents that share a band of either kind become
candidates; the exact similarities decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from armlytics.llm.tables import materialise
from armlytics.llm.text import WORD, Words, chunks, mix64, shingles, signed, text_column
from armlytics.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: A pair of similarity 0.8, weighted or plain, shares one of that kind's 14 bands of 4 samples with a chance of 99.9%.
BANDS, BAND_SAMPLES = 14, 4
#: Shingles in fewer than this share of the documents count as equally rare.
RAREST = 1e-2
_SKETCH_BITS = 16


@dataclass(frozen=True)
class Rarity:
    """Inverse document frequency from two rows of hashed counts over all documents.

    A slot counts every document once per shingle that falls into it. The typical
    slot shows what rare shingles add, which is taken off before use.
    """

    shares: np.ndarray

    def share(self, shingle: np.ndarray) -> np.ndarray:
        slots = [(shingle >> np.uint64(16 * row)) & np.uint64((1 << _SKETCH_BITS) - 1) for row in range(len(self.shares))]
        return np.minimum.reduce([row[slot] for row, slot in zip(self.shares, slots, strict=True)])

    def weights(self, shingle: np.ndarray) -> np.ndarray:
        return -np.log(np.clip(self.share(shingle), RAREST, 0.5))


def _bags(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, shingle, count)``, sorted, for the distinct shingles of each text."""
    words = Words(data, borders, WORD)
    grams, cuts = shingles(words.hashes(), words.cuts, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (grams[1:] != grams[:-1]))[: len(text)])
    return text[new], grams[new], np.diff(np.append(new, len(text)))


def learn_rarity(documents: DataFrame) -> Rarity:
    """Count in how many of ``documents(text)`` shingles occur, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, n = np.zeros((2, 1 << _SKETCH_BITS), np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, _, data, borders in chunks(text_column(batch)):
                _, grams, _ = _bags(data, borders)
                for row in range(2):
                    slots[row] += np.bincount((grams >> np.uint64(16 * row)) & np.uint64((1 << _SKETCH_BITS) - 1), minlength=1 << _SKETCH_BITS)
        used = np.flatnonzero(slots.ravel())
        yield pa.record_batch({"slot": np.append(-1, used), "n": np.append(n, slots.ravel()[used])})

    rows = documents.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2 << _SKETCH_BITS) + 1)
    counts[rows["slot"].to_numpy(np.int64)] = rows["n"]
    table = counts[:-1].reshape(2, -1)
    return Rarity((np.maximum(0, table - np.median(table, axis=1, keepdims=True)) / max(1.0, counts[-1])).astype(np.float32))


def _gamma_quantiles() -> np.ndarray:
    """65,536 equally likely values of the Gamma(2, 1) distribution, by Newton's method."""
    p = (np.arange(1 << 16) + 0.5) / (1 << 16)
    x = np.sqrt(2 * p) - np.log1p(-p)
    for _ in range(60):
        x = np.maximum(x / 2, x - (1 - (1 + x) * np.exp(-x) - p) / (x * np.exp(-x)))
    return x


_GAMMA = _gamma_quantiles().astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


def sample_bands(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """One hash for each text and band; a text without shingles gets zeros."""
    found = np.unique(text)
    starts = np.searchsorted(text, found)
    log_weight = np.log(weight).astype(np.float32)
    bands = np.zeros((texts, BANDS), np.uint64)
    low = np.uint64(0xFFFF)
    for k in range(BANDS * BAND_SAMPLES):
        draw = mix64(shingle ^ np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)))
        rate = _GAMMA[draw & low]
        shift = ((draw >> np.uint64(16)) & low).astype(np.float32) / np.float32(1 << 16)
        level = np.floor(log_weight / rate + shift)
        rank = _LOG_GAMMA[(draw >> np.uint64(32)) & low] - rate * (level - shift + 1)
        # Equal samples have equal ranks, and others practically never do.
        least = np.minimum.reduceat(rank, starts).view(np.uint32).astype(np.uint64) if len(found) else np.empty(0, np.uint64)
        band = k // BAND_SAMPLES
        bands[found, band] = mix64(bands[found, band] * np.uint64(31) + least + np.uint64(k + 1))
    return bands


def plain_bands(text: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """Like ``sample_bands``, with every distinct shingle weighing the same."""
    found = np.unique(text)
    starts = np.searchsorted(text, found)
    bands = np.zeros((texts, BANDS), np.uint64)
    for k in range(BANDS * BAND_SAMPLES if len(found) else 0):
        least = np.minimum.reduceat(mix64(shingle ^ np.uint64(pow(0xD1342543DE82EF95, k + 1, 1 << 64))), starts)
        band = k // BAND_SAMPLES
        bands[found, band] = mix64(bands[found, band] * np.uint64(31) + least + np.uint64(k + 1))
    return bands


def _signatures(documents: DataFrame, rarity: Rarity) -> DataFrame:
    """``(doc_id, digest, bands, kinds, weight)`` of each text.

    That is a digest of the exact text, NULL for NULL, its band hashes, and the
    number and total weight of its distinct shingles.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in chunks(text_column(batch)):
                text, grams, count = _bags(data, borders)
                weight = count * shared.value.weights(grams)
                weighted = sample_bands(text, grams, weight, end - row)
                bands = np.concatenate((weighted, plain_bands(text, grams, end - row)), axis=1)
                used = np.append(0, np.cumsum(bands.any(axis=1) * bands.shape[1]))
                digests = [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(borders[:-1], borders[1:], strict=True)]
                missing = batch.column("text").slice(row, end - row).is_null().to_numpy(zero_copy_only=False)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, end - row),
                    "digest": pa.array(digests, pa.binary(), mask=missing),
                    "bands": pa.ListArray.from_arrays(pa.array(used, pa.int32()), pa.array(signed(bands[bands.any(axis=1)].ravel()))),
                    "kinds": np.bincount(text, minlength=end - row),
                    "weight": np.bincount(text, weight, end - row).astype(float),
                })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, digest binary, bands array<long>, kinds long, weight double")


def _similar(pairs: DataFrame, rarity: Rarity, min_similarity: float) -> DataFrame:
    """``(a, b)`` of ``pairs(a, b, text_a, text_b)`` whose Jaccard similarity, weighted or plain, is high enough."""
    shared = pairs.sparkSession.sparkContext.broadcast(rarity)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                sides = []
                for name in ("text_a", "text_b"):
                    for row, _, data, borders in chunks(text_column(part, name)):
                        text, grams, count = _bags(data, borders)
                        sides.append((text + row, grams, count * shared.value.weights(grams), np.full(len(text), name == "text_b")))
                text, grams, weight, second = (np.concatenate(x) for x in zip(*sides, strict=True))
                order = np.lexsort((second, grams, text))
                text, grams, weight = text[order], grams[order], weight[order]
                same = (text[1:] == text[:-1]) & (grams[1:] == grams[:-1])
                common = np.bincount(text[1:][same], np.minimum(weight[1:], weight[:-1])[same], part.num_rows)
                total = np.bincount(text, weight, part.num_rows)
                near = common >= min_similarity * (total - common)
                # Within a very large family of copies, what they share counts as common; plain sets still tell.
                both, sizes = np.bincount(text[1:][same], minlength=part.num_rows), np.bincount(text, minlength=part.num_rows)
                near |= both >= min_similarity * (sizes - both)
                yield part.select(["a", "b"]).filter(pa.array(near & (total > 0)))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(verify, f"a {kind}, b {kind}")


def _compared(pairs: DataFrame, texts: DataFrame, rarity: Rarity, min_similarity: float) -> DataFrame:
    """The similar ones of ``pairs(a, b)``, whose texts are in ``texts(doc_id, text)``."""
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return materialise(_similar(with_both, rarity, min_similarity), "links")


def _link_to_leaders(members: DataFrame, texts: DataFrame, rarity: Rarity, min_similarity: float) -> DataFrame:
    """Links ``(a, b)`` between the documents of each bucket of ``members(bucket, doc, meets)`` and a leader.

    The leader is the document that meets most others.
    """
    leads = materialise(members.groupBy("bucket").agg(F.max_by("doc", F.struct("meets", -F.col("doc"))).alias("lead")), "leads")
    met = members.join(leads, "bucket").where("doc <> lead").select(F.col("doc").alias("a"), F.col("lead").alias("b")).distinct()
    return _compared(materialise(met, "met"), texts, rarity, min_similarity)


def _weighed_shingles(texts: DataFrame, rarity: Rarity) -> DataFrame:
    """``(doc, part, shingle, weight)``: the distinct shingles of ``texts(doc, part, text)``."""
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in chunks(text_column(batch)):
                text, grams, count = _bags(data, borders)
                owner = batch.select(["doc", "part"]).slice(row, end - row).take(pa.array(text))
                yield pa.record_batch({"doc": owner.column("doc"), "part": owner.column("part"), "shingle": signed(grams), "weight": (count * shared.value.weights(grams)).astype(float)})

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.select("doc", "part", "text").mapInArrow(weigh, f"doc {kind}, part {kind}, shingle long, weight double")


def _leading_shingles(shingles: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """``(measure, shingle, doc, part, size, rest)``: shingles that may be the first ones that a document shares with a similar one.

    All documents order their shingles alike: those of a single part, then those of
    few documents, then the others. ``size`` is the number or the weight of a document's
    shingles, and ``rest`` what remains of it from this shingle on. What two similar texts
    share makes up at least ``min_similarity`` of each and lies in both rests.
    """
    found_in = shingles.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("docs"))
    spread = materialise(found_in.where("low < high").select("shingle", "docs"), "spread-shingles")
    from_here_on = Window.partitionBy("doc").orderBy(F.desc("docs"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = shingles.select("doc", "shingle", "weight").join(spread, "shingle").select(
        "doc", "shingle", F.count("*").over(from_here_on).cast("double").alias("kinds_left"), F.sum("weight").over(from_here_on).alias("weight_left")
    )
    measures = [F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("size"), F.col(f"{name}_left").alias("rest")) for name in ("kinds", "weight")]
    return ordered.join(docs, "doc").select("shingle", "doc", "part", F.inline(F.array(*measures))).where(F.col("rest") >= min_similarity * F.col("size"))


def _pairs_to_compare(docs: DataFrame, texts: DataFrame, rarity: Rarity, min_similarity: float) -> DataFrame:
    """``(a, b)``: all similar documents of different parts of ``docs(doc, part, kinds, weight)``, and few others.

    Many texts may have much in common without being similar. The first shingle that
    two similar ones share leaves enough of both, which hardly any other pair achieves.
    """
    weighed = materialise(_weighed_shingles(texts.withColumnRenamed("doc_id", "doc").join(docs, "doc"), rarity), "shingles-apart")
    # Sums of weights are rounded.
    least = min_similarity * (1 - 1e-6)
    leading = materialise(_leading_shingles(weighed, docs, least), "leading-shingles")
    # What two texts share is at least this part of both sizes together, so twice this part of the smaller one.
    part = least / (1 + least)
    a, b = leading.where(F.col("rest") >= 2 * part * F.col("size")).alias("a"), leading.alias("b")
    same = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.measure") == F.col("b.measure"))
    enough = (F.col("a.size") <= F.col("b.size")) & (F.least("a.rest", "b.rest") >= part * (F.col("a.size") + F.col("b.size")))
    met = a.join(b, same & (F.col("a.part") != F.col("b.part")) & enough)
    return met.select(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b")).distinct()


def _link_the_rest(members: DataFrame, links: DataFrame, texts: DataFrame, rarity: Rarity, min_similarity: float) -> DataFrame:
    """Links ``(a, b)`` between all similar documents that share a bucket of ``members`` and that ``links`` leave apart."""
    groups = connected_components(links)
    rows = members.join(groups, members.doc == groups.node, "left").select("bucket", "doc", "kinds", "weight", F.coalesce("component", "doc").alias("part"))
    rows = materialise(rows, "parted-members")
    mixed = materialise(rows.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("bucket"), "mixed-buckets")
    docs = materialise(rows.join(mixed, "bucket").select("doc", "part", "kinds", "weight").distinct(), "apart")
    pairs = materialise(_pairs_to_compare(docs, texts, rarity, min_similarity), "pairs-apart")
    return _compared(pairs, texts, rarity, min_similarity)


def near_duplicate_classes(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, kept)`` for ``documents(doc_id, text)``: near-duplicates share a class.

    The class is named by its smallest id, whose document is the one to keep.
    Equal texts always share a class, and one of them stands for all from then
    on. The documents that share a band are compared with a leader among them,
    which links most families. Then all similar documents that share a band but are
    still apart are found and linked. NULL texts are alone in their class; texts
    without words match exact copies only.
    """
    rarity = learn_rarity(documents)
    signed_texts = materialise(_signatures(documents, rarity), "signatures")
    originals = materialise(
        signed_texts.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("original"), *(F.any_value(c).alias(c) for c in ("bands", "kinds", "weight"))), "originals"
    )
    banded = originals.select(F.col("original").alias("doc"), "kinds", "weight", F.posexplode("bands").alias("band", "hash")).select(
        "doc", "kinds", "weight", "band", F.xxhash64("band", "hash").alias("bucket")
    )
    shared = materialise(banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = materialise(banded.join(shared, "bucket"), "members")
    # The document that meets most others is most likely what the others were made from.
    meets = materialise(members.groupBy("doc").agg(F.sum("size").alias("meets")), "meets")
    texts = materialise(documents.select("doc_id", "text").join(meets.select(F.col("doc").alias("doc_id")), "doc_id"), "texts")
    links = _link_to_leaders(members.join(meets, "doc"), texts, rarity, min_similarity)
    groups = connected_components(links.union(_link_the_rest(members, links, texts, rarity, min_similarity)))
    classes = originals.join(groups, originals.original == groups.node, "left").select("digest", F.coalesce("component", "original").alias("class_id"))
    return signed_texts.select("doc_id", "digest").join(materialise(classes, "classes"), "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), (F.coalesce("class_id", "doc_id") == F.col("doc_id")).alias("kept")
    )


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{base_dir}/documents.parquet"))

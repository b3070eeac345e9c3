"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions. For each decision, every context of up to
``depth`` preceding bytes holds a Krichevsky-Trofimov estimate, and context-tree
weighting mixes the estimates of all depths by how well each explains the
corpus. The mixture is computed once for each byte and context, on the
executors, so scoring a byte is a lookup: in memory if it is common, else by a
join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from armlytics.llm.tables import materialise, remainder
from armlytics.llm.text import CHUNK_BYTES, LOWER, VISIBLE, Words, chunks, signed, sums, text_column

#: Stands before and after every text; no UTF-8 text holds this byte.
EDGE = 0xFF
#: The count of texts is kept as that of a token with this hash.
END_TOKEN = 0
#: Rows of bytes with their contexts that one task weighs at a time.
GROUP_GRAMS = 200_000


def _framed(data: np.ndarray, borders: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased texts with ``depth`` edge bytes around each, the places to predict, and where each text's begin."""
    size = np.diff(borders)
    framed = np.full(len(data) + depth * (len(size) + 1), EDGE, np.uint8)
    text = np.repeat(np.arange(len(size)), size)
    framed[np.arange(len(data)) + depth * (text + 1)] = LOWER[data]
    starts = borders[:-1] + np.arange(len(size))
    places = np.arange(len(data) + len(size)) + np.repeat(depth + (depth - 1) * np.arange(len(size)), size + 1)
    return framed, places, starts


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving ``x`` up by six."""
    shift = sum(np.log(x + i) for i in range(6))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the counts under the Krichevsky-Trofimov estimator, and its next chance of a one."""
    block = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)
    return block, (ones + 0.5) / (zeros + ones + 1)


@dataclass(frozen=True)
class Level:
    """Contexts of one length with the bytes that follow them, sorted by ``key``: the context, latest byte lowest, then the byte.

    ``up`` is the row of the same byte after the context that is one byte
    shorter. Contexts that are not ``listed`` share one leaf of the shorter one.
    """

    key: np.ndarray
    n: np.ndarray
    up: np.ndarray
    listed: np.ndarray


def _levels(key: np.ndarray, n: np.ndarray, shortest: int, longest: int, min_count: int) -> tuple[np.ndarray, list[Level]]:
    """Keys of the contexts before the shortest ones, and the levels from the shortest to the longest."""
    levels = []
    for d in range(longest, shortest - 1, -1):
        context = key >> 8
        _, at = np.unique(context, return_inverse=True)
        short = (context & ((1 << 8 * max(0, d - 1)) - 1)) << 8 | key & 255
        shorter, up = np.unique(short, return_inverse=True)
        levels.append(Level(key, n, up, (np.bincount(at, n) >= min_count)[at] | (d == 0)))
        key, n = shorter, np.bincount(up, n, len(shorter))
    return key, levels[::-1]


def _weigh(levels: list[Level], bit: int, below: np.ndarray | None, rows: int) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
    """The estimates of one binary decision, for each level and each node, from the longest contexts to the shortest.

    ``below`` holds, for each row of the last level, what longer contexts say:
    the zeros and ones of those not listed, and the log probability of the
    others. The same is returned for the ``rows`` before the first level.
    """
    kept = []
    for i in range(len(levels) - 1, -1, -1):
        level = levels[i]
        first = np.flatnonzero(np.diff(level.key >> (8 - bit), prepend=-1))
        node = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(level.key))))
        one = level.key >> (7 - bit) & 1
        zeros, ones = (np.bincount(node, level.n * side, len(first)) for side in (1 - one, one))
        own, chance = _estimate(zeros, ones)
        if below is None:
            weighted, share, rest = own, np.ones(len(first)), chance
        else:
            rest_zeros, rest_ones, longer = (np.bincount(node, x, len(first)) for x in below)
            split, rest = _estimate(rest_zeros, rest_ones)
            weighted = np.logaddexp(own, split + longer) - np.log(2)
            share = np.exp(own - np.log(2) - weighted)
        kept.append((first, node, chance, share, rest))
        listed = level.listed[first]
        below = np.stack([
            np.bincount(level.up[first], x, len(levels[i - 1].key) if i else rows) for x in (zeros * ~listed, ones * ~listed, weighted * listed)
        ])
    return kept[::-1], below


def _mix(levels: list[Level], kept: list[tuple[np.ndarray, ...]], state: np.ndarray) -> np.ndarray:
    """Carry the mixture of the shorter contexts through ``levels``.

    For each row, the state is the chance of a one mixed so far, the weight left
    for longer contexts, and the chance if no longer context is listed.
    """
    for level, (first, node, chance, share, rest) in zip(levels, kept, strict=True):
        mixed, left, stop = state[:, level.up[first]]
        listed = level.listed[first]
        mixed = np.where(listed, mixed + left * share * chance, stop)
        left = np.where(listed, left * (1 - share), 0.0)
        state = np.stack((mixed, left, mixed + left * rest))[:, node]
    return state


def _grams(data: np.ndarray, borders: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and text end after its context, as a key of the longest level, and where each text's begin."""
    framed, places, starts = _framed(data, borders, depth)
    gram = framed[places].astype(np.int64)
    for d in range(depth):
        gram |= framed[places - d - 1].astype(np.int64) << 8 * (d + 1)
    return gram, starts


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(place, np.concatenate(counts), len(key)).astype(np.int64)


def gram_counts(documents: DataFrame, depth: int) -> DataFrame:
    """``(gram, n)`` for each byte of ``documents(text, learn)`` with its context: how often it occurs where ``learn`` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
        for batch in batches:
            for weight in (0, 1):
                own = batch.filter(pc.equal(batch["learn"], bool(weight)))
                for _, _, data, borders in chunks(text_column(own)):
                    key, n = np.unique(_grams(data, borders, depth)[0], return_counts=True)
                    keys.append(key)
                    counts.append(n * weight)
                    held += len(key)
                    if held > 4_000_000:
                        keys, counts = ([x] for x in _summed(keys, counts))
                        held = 0
                        if len(keys[0]) > 3_000_000:
                            yield pa.record_batch({"gram": keys[0], "n": counts[0]})
                            keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        key, n = _summed(keys, counts)
        yield pa.record_batch({"gram": key, "n": n})

    return documents.select("text", "learn").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def gram_logs(grams: DataFrame, depth: int, min_count: int = 2) -> DataFrame:
    """``(gram, n, log)``: the log10 probability of each byte of ``grams(gram, n)`` after its context.

    Every context seen ``min_count`` times has its own estimates. Contexts that
    end in the same three bytes are weighed together on the executors. Only the
    contexts of up to two bytes, whose number the alphabet bounds, are weighed on
    the driver.
    """
    top = 2
    ending = F.shiftright("gram", 8).bitwiseAND((1 << 8 * (top + 1)) - 1)
    parts = -(-grams.count() // GROUP_GRAMS)
    grouped = grams.withColumn("part", F.pmod(F.xxhash64(ending), F.lit(max(1, parts)))).groupBy("part")

    def bottom(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[Level]]:
        gram, n = table["gram"].to_numpy(), table["n"].to_numpy()
        order = np.argsort(gram)
        return gram[order], n[order], *_levels(gram[order], n[order], top + 1, depth, min_count)

    def rise(table: pa.Table) -> pa.Table:
        _, _, short, levels = bottom(table)
        found = [_weigh(levels, bit, None, len(short))[1] for bit in range(8)]
        zeros, ones, log = np.concatenate(found, axis=1)
        return pa.table({"key": np.tile(short, 8), "bit": np.repeat(np.arange(8), len(short)), "zeros": zeros, "ones": ones, "log": log})

    risen = grouped.applyInArrow(rise, "key long, bit long, zeros double, ones double, log double")
    rows = risen.groupBy("key", "bit").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "log"))).toPandas().sort_values(["bit", "key"])
    short = F.shiftright("gram", 8).bitwiseAND((1 << 8 * top) - 1) * 256 + F.col("gram").bitwiseAND(255)
    counts = grams.groupBy(short.alias("key")).agg(F.sum("n").alias("n")).toPandas().sort_values("key")
    key = counts["key"].to_numpy(np.int64)
    below = rows[["zeros", "ones", "log"]].to_numpy(np.float64).reshape(8, len(key), 3).transpose(0, 2, 1)
    _, levels = _levels(key, counts["n"].to_numpy(np.float64), 0, top, min_count)
    # Before the shortest context nothing is mixed and all weight is left.
    start = np.repeat([[0.0], [1.0], [0.5]], max(1, len(key)), axis=1)
    states = np.stack([_mix(levels, _weigh(levels, bit, below[bit], len(key))[0], start) for bit in range(8)])
    shared = grams.sparkSession.sparkContext.broadcast((key, states))

    def fall(table: pa.Table) -> pa.Table:
        gram, n, short, levels = bottom(table)
        key, states = shared.value
        at, log = np.searchsorted(key, short), np.zeros(len(gram))
        for bit in range(8):
            one = _mix(levels, _weigh(levels, bit, None, len(short))[0], states[bit][:, at])[0]
            log += np.log10(np.where(gram >> (7 - bit) & 1, one, 1 - one))
        return pa.table({"gram": gram, "n": n, "log": log.astype(np.float32)})

    return grouped.applyInArrow(fall, "gram long, n long, log float")


def token_counts(documents: DataFrame) -> DataFrame:
    """``(token, n)``: how often each word of ``documents(text)`` occurs, by hash, and how many texts end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts, texts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
        for batch in batches:
            texts += batch.num_rows
            for _, _, data, borders in chunks(text_column(batch)):
                token, n = np.unique(signed(Words(data, borders, VISIBLE).hashes()), return_counts=True)
                tokens.append(token)
                counts.append(n)
            if sum(map(len, tokens)) > 2_000_000:
                token, n = _summed(tokens, counts)
                yield pa.record_batch({"token": token, "n": n})
                tokens, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        token, n = _summed([*tokens, np.array([END_TOKEN])], [*counts, np.array([texts])])
        yield pa.record_batch({"token": token[n > 0], "n": n[n > 0]})

    return documents.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def score_documents(documents: DataFrame, learn: Column, min_token_share: float = 1e-6, min_gram_share: float = 2.5e-7, depth: int = 5) -> DataFrame:
    """Score every whole text of ``documents(doc_id, text)`` with models learnt from all of those where ``learn`` is true.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``:
    log10 probabilities under word frequencies with one added to each count, and
    under the context tree. Words that make up ``min_token_share`` of the corpus,
    and bytes with their contexts that make up ``min_gram_share`` (at most one
    by this share), are looked up in memory, all others by a join. NULL counts as empty text, which consists
    of its end alone.
    """
    texts = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = materialise(token_counts(texts.where("learn")), "tokens")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") >= max(2.0, min_token_share * total)).toPandas().sort_values("token")
    grams = materialise(gram_logs(materialise(gram_counts(texts, depth), "grams"), depth), "gram-logs")
    size = grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    usual = grams.where(F.col("n") >= max(2.0, min_gram_share * size)).select("gram", "log").toPandas().sort_values("gram")
    # A last entry that no hash and no gram has keeps every search inside the tables.
    end = np.iinfo(np.int64).max
    shared = documents.sparkSession.sparkContext.broadcast((
        np.append(common["token"].to_numpy(np.int64), end), np.append(np.log10(common["n"].to_numpy(np.float64) + 1), 0.0),
        np.append(usual["gram"].to_numpy(np.int64), end), np.append(usual["log"].to_numpy(np.float32), np.float32(0)),
    ))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs, usual, usual_logs = shared.value
        for batch in batches:
            for row, end, data, borders in chunks(text_column(batch), CHUNK_BYTES):
                words = Words(data, borders, VISIBLE)
                token = signed(words.hashes())
                at = np.searchsorted(known, token)
                found = known[at] == token
                rare = np.append(0, np.cumsum(~found))[words.cuts]
                gram, starts = _grams(data, borders, depth)
                place = np.searchsorted(usual, gram)
                seen = usual[place] == gram
                unusual = np.append(0, np.cumsum(~seen))[np.append(starts, len(gram))]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, end - row),
                    "n_tokens": (words.counts + 1).astype(np.int64),
                    "n_common": sums(found.astype(np.int64), words.cuts),
                    "common": np.bincount(words.texts(), np.where(found, logs[at], 0.0), end - row).astype(np.float64),
                    "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(token[~found])),
                    "usual": np.add.reduceat(np.where(seen, usual_logs[place].astype(np.float64), 0.0), starts),
                    "unusual": pa.ListArray.from_arrays(pa.array(unusual, pa.int32()), pa.array(gram[~seen])),
                })

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = materialise(
        texts.select("doc_id", "text").mapInArrow(
            score, f"doc_id {kind}, n_tokens long, n_common long, common double, rare array<long>, usual double, unusual array<long>"
        ),
        "scores",
    )
    rare = scored.select("doc_id", F.explode("rare").alias("token")).join(counts, "token").groupBy("doc_id").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")
    )
    unusual = scored.select("doc_id", F.explode("unusual").alias("gram")).join(grams, "gram").groupBy("doc_id").agg(F.sum(F.col("log").cast("double")).alias("unusual_logs"))
    ends = counts.where(F.col("token") == END_TOKEN).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    base = F.col("common") + zero("rare_logs") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return scored.drop("rare", "unusual").join(rare, "doc_id", "left").join(unusual, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + zero("n_rare") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("usual") + zero("unusual_logs")).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from the six sevenths that are not held out."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    scored = score_documents(documents, remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

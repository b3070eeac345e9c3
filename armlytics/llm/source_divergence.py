"""How the sources of each language differ in their use of words, by chunk factorization.

Texts repeat the same runs between white space over and over. Each document
therefore only counts its chunks; every chunk that occurs anywhere is split into
terms once, and its terms are joined back to the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from armlytics.llm.tables import materialise
from armlytics.llm.text import LOWER, VISIBLE, Words, chunks, mix64, text_column

#: Letters, and every character beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A term's share of its group is given in parts of this many, with this much added to each count.
SCALE, ADDED = 1_000_000_000, 5
#: Pairs of a document and a chunk that a task holds before it sums them up.
HELD_PAIRS = 2_000_000


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data``, which follow one another, as strings."""
    borders = np.stack((starts, ends), axis=1).ravel().astype(np.int64)
    cut = pa.LargeStringArray.from_buffers(max(0, len(borders) - 1), pa.py_buffer(borders), pa.py_buffer(np.ascontiguousarray(data)))
    return cut.take(pa.array(np.arange(0, len(borders), 2)))


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted keys begins."""
    return np.flatnonzero(np.append(True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))[: len(keys[0])])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.astype(np.int32)))


def chunk_uses(documents: DataFrame, sources: list[tuple[str, str]], min_documents: int) -> DataFrame:
    """``(lang, chunk, documents, task, rows, sources, counts)``: lower-cased chunks of ``documents(lang, source, text)``, summed up within each task.

    ``sources`` lists every language with a source; languages and sources are
    given by the place where they first stand in it. ``documents`` counts the
    documents that hold the chunk, and if these are fewer than
    ``min_documents``, ``rows`` tells them apart within the task.
    """
    places = {source: i for i, source in enumerate(sources)}
    langs = [lang for lang, _ in sources]
    first = np.array([langs.index(lang) for lang in langs], np.int64)

    def summed(pairs: list[tuple[np.ndarray, ...]], spellings: list[tuple[np.ndarray, pa.Array]], task: int) -> pa.RecordBatch:
        chunk, source, row, n = (np.concatenate(part) for part in zip(*pairs, strict=True))
        spread = chunk ^ mix64(first[source].astype(np.uint64))
        order = np.lexsort((source, spread))
        spread, chunk, source, row, n = spread[order], chunk[order], source[order], row[order], n[order]
        use = _firsts(spread, source)
        at = _firsts(spread)
        held = np.diff(np.append(at, len(chunk)))
        named = held < min_documents
        known, spelled = np.unique(np.concatenate([h for h, _ in spellings]), return_index=True)
        spelling = pa.chunked_array([s for _, s in spellings]).take(pa.array(spelled[np.searchsorted(known, chunk[at])]))
        uses = np.diff(np.append(np.searchsorted(use, at), len(use)))
        return pa.record_batch({
            "lang": first[source[at]].astype(np.int32),
            "chunk": pa.concat_arrays(spelling.cast(pa.string()).chunks),
            "documents": held.astype(np.int64),
            "task": np.full(len(at), task, np.int32),
            "rows": _lists(row[np.repeat(named, held)], held * named),
            "sources": _lists(source[use], uses),
            "counts": _lists(np.add.reduceat(n, use), uses),
        })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), 0
        pairs, spellings, held = [], [], 0
        for batch in batches:
            owner = np.array([places[s] for s in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)], np.int32)
            for row, _, data, borders in chunks(text_column(batch)):
                words = Words(data, borders, VISIBLE)
                chunk, text = words.hashes(), words.texts()
                order = np.lexsort((text, chunk))
                chunk, text = chunk[order], text[order]
                new = _firsts(chunk, text)
                pairs.append((chunk[new], owner[row + text[new]], (seen + row + text[new]).astype(np.int32), np.diff(np.append(new, len(chunk))).astype(np.int32)))
                place = np.sort(order[_firsts(chunk)])
                spellings.append((words.hashes()[place], _spelled(LOWER[data], words.starts[place], words.ends[place])))
                held += len(new)
                if held > HELD_PAIRS:
                    yield summed(pairs, spellings, task)
                    pairs, spellings, held = [], [], 0
            seen += batch.num_rows
        if held:
            yield summed(pairs, spellings, task)

    return documents.select("lang", "source", "text").mapInArrow(
        count, "lang int, chunk string, documents long, task int, rows array<int>, sources array<int>, counts array<int>"
    )


def chunk_terms(uses: DataFrame) -> DataFrame:
    """``(lang, chunk, documents, term, times)``: the terms of each chunk, and how many documents of a language hold it."""
    held = uses.groupBy("chunk", "lang").agg(F.sum("documents").alias("documents"))
    split = held.groupBy("chunk").agg(F.collect_list(F.struct("lang", "documents")).alias("held")).select(
        "chunk", "held", F.regexp_extract_all("chunk", F.lit(f"({TERM})"), F.lit(1)).alias("terms")
    )
    apart = split.select("chunk", "held", "terms", F.explode(F.array_distinct("terms")).alias("term"))
    times = F.size(F.filter("terms", lambda t: t == F.col("term")))
    return apart.select("chunk", "term", times.alias("times"), F.inline("held"))


def common_terms(uses: DataFrame, terms: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, term)`` for the terms in at least ``min_documents`` documents of a language.

    A term occurs in no fewer documents than its commonest chunk and in no more
    than all its chunks together. Only where these two leave the answer open are
    the documents themselves counted.
    """
    limits = materialise(
        terms.groupBy("lang", "term").agg(F.max("documents").alias("least"), F.sum("documents").alias("most")).where(F.col("most") >= min_documents),
        "term-limits",
    )
    certain, open_terms = limits.where(F.col("least") >= min_documents), limits.where(F.col("least") < min_documents)
    holders = materialise(open_terms.select("lang", "term").join(terms.select("lang", "chunk", "term"), ["lang", "term"]), "open-chunks")
    counted = (
        uses.select("lang", "chunk", "task", "rows").join(holders, ["lang", "chunk"]).select("lang", "term", "task", F.explode("rows").alias("row"))
        .distinct().groupBy("lang", "term").count()
    )
    return materialise(certain.select("lang", "term").union(counted.where(F.col("count") >= min_documents).select("lang", "term")), "common-terms")


def _distances(shares: DataFrame) -> DataFrame:
    """``(lang, one, other, value)``: for each two places in ``shares(lang, shares)``, their absolute differences summed over all rows."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                own = batch.filter(pc.equal(batch["lang"], lang))
                share = own["shares"].flatten().to_numpy().reshape(own.num_rows, -1)
                total = np.stack([np.abs(share - share[:, [i]]).sum(axis=0) for i in range(share.shape[1])])
                totals[lang.as_py()] = totals.get(lang.as_py(), 0) + total
        for lang, total in totals.items():
            one, other = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch({"lang": np.full(total.size, lang, np.int32), "one": one, "other": other, "value": total.ravel()})

    parts = shares.select("lang", "shares").mapInArrow(add_up, "lang int, one long, other long, value long")
    return parts.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source of ``documents(text, lang, source)`` differs within its language.

    Compared are the terms in at least ``min_documents`` documents of the
    language. A term's share of a source is ``1 + floor(SCALE * (n + ADDED) / (N + ADDED * terms))``
    with ``n`` of the source's ``N`` occurrences. Part ``pair`` ranks the other
    sources by how far all shares lie apart; part ``term`` the ``top_terms``
    terms whose share exceeds that of the whole language most. Ties go by name.

    NULL counts as empty text, language or source. Every row is a document of
    its own, also a repeated one. A language without common terms has distances
    of 0, and an empty table gives no rows.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # The result has a row for every two sources of a language, so their list is small.
    names = [(r["lang"], r["source"]) for r in texts.select("lang", "source").distinct().orderBy("lang", "source").collect()]
    uses = materialise(chunk_uses(texts, names, min_documents), "chunk-uses")
    terms = materialise(chunk_terms(uses), "chunk-terms")
    common = common_terms(uses, terms, min_documents)
    wanted = materialise(terms.join(common, ["lang", "term"]).select("lang", "chunk", "term", "times"), "common-chunks")
    counts = materialise(
        uses.select("lang", "chunk", "sources", "counts").join(wanted, ["lang", "chunk"])
        .select("lang", "term", "times", F.inline(F.arrays_zip("sources", "counts")))
        .groupBy("lang", "term", "sources").agg(F.sum(F.col("counts").cast("long") * F.col("times")).alias("n")), "term-counts",
    )
    sizes = {r["sources"]: r["size"] for r in counts.groupBy("sources").agg(F.sum("n").alias("size")).collect()}
    listed = documents.sparkSession.createDataFrame(
        [(next(j for j, other in enumerate(names) if other[0] == lang), i, lang, source, sizes.get(i, 0)) for i, (lang, source) in enumerate(names)],
        "lang int, place int, lang_name string, source string, size long",
    )
    langs = listed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "size"))).alias("places"), F.sum("size").alias("lang_size")).join(
        common.groupBy("lang").agg(F.count("*").alias("terms")), "lang"
    )
    share = f"1 + ({SCALE} * (cast(%s as decimal(20, 0)) + {ADDED})) div (%s + {ADDED} * terms)"
    shares = materialise(
        counts.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("sources", "n"))).alias("used"), F.sum("n").alias("n"))
        .join(langs, "lang").select(
            "lang", "term", "used", F.expr(share % ("n", "lang_size")).alias("usual"),
            F.expr(f"transform(places, s -> {share % ('coalesce(used[s.place], 0)', 's.size')})").alias("shares"),
        ), "shares",
    )
    # Sources of one language follow one another in the list, as their shares do.
    others = listed.select("lang", F.col("place").alias("other_place"), F.col("source").alias("item"))
    distances = _distances(shares).withColumns({"place": F.col("lang") + F.col("one"), "other_place": F.col("lang") + F.col("other")})
    pairs = listed.join(others, "lang").where("place <> other_place").join(distances, ["lang", "place", "other_place"], "left").select(
        F.col("lang_name").alias("lang"), "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    marked = shares.select("lang", "term", "used", "usual", F.posexplode("shares").alias("one", "share")).withColumn("place", F.col("lang") + F.col("one"))
    marked = marked.where((F.col("used")[F.col("place")] > 0) & (F.col("share") > F.col("usual"))).join(listed, ["lang", "place"]).select(
        F.col("lang_name").alias("lang"), "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")
    )
    order = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).union(marked.withColumn("rank", order).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distances between the sources of all documents, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{base_dir}/documents.parquet"))


#: The same result for documents, as a DuckDB statement that counts every term of every text.
SOURCE_DIVERGENCE_SQL = r"""WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), t AS (
  SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d
), kept AS (SELECT lang, term FROM t GROUP BY ALL HAVING count(DISTINCT id) >= 30
), v AS (SELECT lang, count(*) AS v FROM kept GROUP BY ALL
), g AS (SELECT DISTINCT lang, source FROM d
), c AS (
  SELECT g.lang, g.source, kept.term, count(t.id) AS n
  FROM g JOIN kept USING (lang) LEFT JOIN t ON t.lang = g.lang AND t.source = g.source AND t.term = kept.term GROUP BY ALL
), p AS (
  SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v) AS p
  FROM c JOIN v USING (lang)
), l AS (SELECT lang, term, sum(n) AS n FROM c GROUP BY ALL
), q AS (
  SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang) + 5 * v) AS q FROM l JOIN v USING (lang)
), f AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q
), r AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM f
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank FROM r WHERE part = 'pair' OR rank <= 50"""

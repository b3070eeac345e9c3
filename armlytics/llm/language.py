"""Language identification with a Bloom filter that is sliced by language.

Each language has a set of characteristic 4-byte n-grams. One Bloom filter
holds all the sets: a slot is a bitmask of languages, so a single lookup tells
every language whose set contains an n-gram. The number of hits per language,
less what false positives add, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from armlytics.llm.tables import keep_where, remainder, sampled
from armlytics.llm.text import CHUNK_BYTES, chunks, mix64, sums, text_column

UNDETERMINED = "und"
_LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_PLAIN = np.where(_LETTERS, np.arange(256), 0x20).astype(np.uint32)


def _ngrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, n-grams, cuts)``: for each letter byte, it with one byte before and two after."""
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts), pa.scalar("  ", pa.large_string()), pa.scalar("", pa.large_string()))
    for row, end, data, borders in chunks(padded, CHUNK_BYTES):
        plain = _PLAIN[data]
        at = np.flatnonzero(_LETTERS[data])
        before = np.concatenate((np.array([0x20], np.uint32), plain))[at]
        grams = before | plain[at] << np.uint32(8) | plain[at + 1] << np.uint32(16) | plain[at + 2] << np.uint32(24)
        yield row, end, grams, np.searchsorted(at, borders)


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter for up to 64 languages a slice.

    ``slices`` holds an array of language bitmasks per 64 languages;
    ``false_positive`` the chance of a false hit per language.
    """

    languages: tuple[str, ...]
    slices: tuple[np.ndarray, ...]
    false_positive: np.ndarray
    probes: int

    @classmethod
    def build(cls, languages: list[str], members: list[np.ndarray], bits: int = 20, probes: int = 3) -> LanguageFilters:
        slices, filled = [], []
        for first in range(0, len(languages), 64):
            group = members[first : first + 64]
            kind = next(t for t, n in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if len(group) <= n)
            table = np.zeros(1 << bits, kind)
            for bit, grams in enumerate(group):
                for slot in _slots(grams, bits, probes):
                    table[np.unique(slot)] |= kind(1 << bit)
            slices.append(table)
            filled += [np.mean((table >> kind(bit)) & kind(1)) for bit in range(len(group))]
        return cls(tuple(languages), tuple(slices), np.array(filled) ** probes, probes)

    def shares(self, grams: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Per text and language, the share of n-grams in the language's set, corrected for false positives."""
        total = np.maximum(1, np.diff(cuts))
        hits = []
        for table in self.slices:
            found = reduce(np.bitwise_and, (table[slot] for slot in _slots(grams, len(table).bit_length() - 1, self.probes)))
            for bit in range(min(64, len(self.languages) - len(hits))):
                hits.append(sums((found >> found.dtype.type(bit)) & found.dtype.type(1), cuts) / total)
        wrong = self.false_positive[:, None]
        return np.clip((np.array(hits) - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1).T

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its score."""
        unknown = len(self.languages)
        winner, score = np.full(len(texts), unknown), np.zeros(len(texts))
        for row, end, grams, cuts in _ngrams(texts) if unknown else ():
            shares = self.shares(grams, cuts)
            best, lettered = shares.argmax(axis=1), np.diff(cuts) > 0
            winner[row:end] = np.where(lettered, best, unknown)
            score[row:end] = np.where(lettered, shares[np.arange(len(best)), best], 0)
        # Bytes beyond ASCII may belong to digits or symbols.
        wordless = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        winner[wordless], score[wordless] = unknown, 0
        return np.array([*self.languages, UNDETERMINED], object)[winner], score


def _slots(grams: np.ndarray, bits: int, probes: int) -> Iterator[np.ndarray]:
    spread = mix64(grams.astype(np.uint64))
    for k in range(probes):
        yield (spread >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)


def learn_filters(labelled: DataFrame, max_documents: int = 4000, min_rate: float = 1e-5, min_relative: float = 0.25) -> LanguageFilters:
    """Learn each language's n-gram set from ``labelled(doc_id, text, lang)``.

    About ``max_documents`` documents a language are used, chosen by a hash of
    their id. An n-gram belongs to a language if it makes up at least
    ``min_rate`` of its n-grams (so a set holds at most ``1 / min_rate``) and is
    at least ``min_relative`` times as common there as where it is commonest,
    which keeps mislabelled documents from blurring the sets. Rows without a
    language are ignored.
    """
    labelled = labelled.where("lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilters((), (), np.zeros(0), 1)
    chosen = reduce(
        lambda a, b: a | b, ((F.col("lang") == lang) & sampled("doc_id", max_documents / n) for lang, n in counts.items())
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                texts = text_column(batch.filter(pc.equal(batch.column("lang"), lang)))
                for _, _, grams, _ in _ngrams(texts):
                    gram, n = np.unique(grams, return_counts=True)
                    yield pa.record_batch({"lang": pa.repeat(lang, len(gram)), "gram": gram.astype(np.int64), "n": n.astype(np.int64)})

    totals = labelled.where(chosen).mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sizes = totals.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = totals.join(F.broadcast(sizes), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("rate"))
    rates = rates.where(F.col("rate") >= min_rate).toPandas()
    best = rates.groupby("gram")["rate"].transform("max")
    rates = rates[rates["rate"] >= min_relative * best]
    languages = sorted(counts)
    return LanguageFilters.build(languages, [rates.loc[rates["lang"] == lang, "gram"].to_numpy(np.uint64) for lang in languages])


def identify_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every whole text of ``documents(doc_id, text)``.

    The score is the corrected share of n-grams in the winner's set. Ties go to
    the language that sorts first. A text that is NULL or has no letter is
    ``und`` with score 0, and so is every text if no language was learnt.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = shared.value.identify(text_column(batch))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": score})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The documents whose text is in a known language, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    return keep_where(documents, lambda batch: shared.value.identify(text_column(batch))[0] != UNDETERMINED)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from the four fifths that are not held out."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    filters = learn_filters(documents.where(remainder("doc_id", 5) != 0))
    return identify_language(documents, filters).select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")

"""Toxicity scores learnt from confirmed toxic documents and unlabelled text.

Only some toxic documents are known; the rest of the corpus is a mixture that
holds further toxic ones. The classifier minimises the non-negative
positive-unlabelled risk: the loss of treating unlabelled text as clean, less
the part that its toxic share causes, never letting the difference go below
zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from armlytics.llm.tables import keep_where, materialise, remainder, sampled
from armlytics.llm.text import WORD, Words, chunks, signed, text_column

#: Bytes of a word that make up its stem feature.
STEM_BYTES = 5
_STEM = np.uint64(0x5851F42D4C957F2D)


def _features(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and features: every word, and every word's stem."""
    words = Words(data, borders, WORD)
    text = words.texts()
    return np.concatenate((text, text)), signed(np.concatenate((words.hashes(), words.hashes(STEM_BYTES) ^ _STEM)))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the presence of features, which are sorted."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        total = np.full(len(borders) - 1, self.bias)
        if len(self.features):
            text, feature = _features(data, borders)
            at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
            known = self.features[at] == feature
            pairs = np.unique(text[known] * len(self.features) + at[known])
            total += np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)], len(total))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate([np.empty(0), *(self.scores(data, borders) for _, _, data, borders in chunks(texts))])


def fit_positive_unlabelled(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, width: int, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk by Adam.

    ``rows`` and ``columns`` list the features present in each document,
    ``positive`` tells the confirmed documents from the unlabelled ones and
    ``prior`` is the share of positives in unlabelled text.
    """
    n, known, unlabelled = len(positive), positive.sum(), (~positive).sum()
    theta, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    theta[width] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        score = np.bincount(rows, theta[columns], n) + theta[width]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.logaddexp(0, score)
        negative_risk = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        clean_slope = np.where(positive, -prior * chance / known, chance / unlabelled)
        if negative_risk >= 0:
            slope = clean_slope + np.where(positive, prior * (chance - 1) / known, 0)
        else:
            slope = -clean_slope
        gradient = np.append(np.bincount(columns, slope[rows], width), slope.sum())
        gradient[:width] += decay * theta[:width]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return theta[:width], float(theta[width])


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_positive: int = 4000, max_unlabelled: int = 12000, min_lift: float = 3.0) -> ToxicityModel:
    """Fit the model on ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most about ``max_positive`` confirmed documents and ``max_unlabelled``
    others are used, chosen by a hash of their id. The toxic share of the
    labelled rows is the class prior. Features are kept if they stand in
    more confirmed documents than the unlabelled rate and chance explain, by a
    factor of ``min_lift`` and five standard errors; weaker ones would add up in
    very long texts. Without a confirmed document, every text scores the prior.
    """
    total, toxic = labels.where("toxic is not null").agg(F.count("*"), F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0))).first()
    prior = min(0.99, max(1e-4, toxic / total if total else 0.0))
    empty = ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior))))
    n = documents.count()
    if not toxic or not n:
        return empty
    confirmed = labels.where((F.col("toxic") == 1) & sampled("doc_id", max_positive / toxic)).select("doc_id").distinct()
    texts = documents.select("doc_id", "text")
    positive = texts.join(F.broadcast(confirmed), "doc_id", "left_semi").withColumn("positive", F.lit(True))
    unlabelled = texts.where(sampled("doc_id", max_unlabelled / n)).withColumn("positive", F.lit(False))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in chunks(text_column(batch)):
                text, feature = _features(data, borders)
                order = np.lexsort((feature, text))
                text, feature = text[order], feature[order]
                new = np.append(True, (text[1:] != text[:-1]) | (feature[1:] != feature[:-1]))[: len(text)]
                cuts = np.searchsorted(text[new], np.arange(end - row + 1))
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(feature[new]))
                yield pa.record_batch({"positive": batch.column("positive").slice(row, end - row), "features": lists})

    sample = materialise(positive.unionByName(unlabelled).mapInArrow(extract, "positive boolean, features array<long>"), "toxicity")
    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    known, others = sizes.get(True, 0), sizes.get(False, 0)
    if not known or not others:
        return empty
    rates = sample.select("positive", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("positive").alias("known"), F.count_if(~F.col("positive")).alias("others")
    )
    expected = (F.col("others") + 1) * known / others
    chosen = rates.where(
        (F.col("known") >= min_lift * expected) & (F.col("known") >= expected + 5 * F.sqrt(expected) + 2.5)
    ).select("feature").toPandas()["feature"].to_numpy(np.int64)
    features = np.sort(chosen)

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            values, cuts = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            kept = np.isin(values, features)
            at = np.append(0, np.cumsum(kept))[cuts]
            places = np.searchsorted(features, values[kept]).astype(np.int32)
            yield pa.record_batch({"positive": batch.column("positive"), "places": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(places))})

    rows = sample.mapInArrow(narrow, "positive boolean, places array<int>").toArrow()
    places = rows.column("places").combine_chunks()
    counts = places.value_lengths().to_numpy()
    weights, bias = fit_positive_unlabelled(
        np.repeat(np.arange(len(counts)), counts), places.flatten().to_numpy(), rows.column("positive").to_numpy(), len(features), prior
    )
    return ToxicityModel(features, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every whole text; NULL and empty texts get the score of a text without features."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": shared.value.score_texts(text_column(batch))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_clean(documents: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return keep_where(documents, lambda batch: shared.value.score_texts(text_column(batch)) < limit)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score and decision for every document, learnt from the four fifths that are not held out."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    learning = remainder("doc_id", 5) != 0
    model = learn_toxicity(documents.where(learning), labels.where(learning))
    return score_toxicity(documents, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

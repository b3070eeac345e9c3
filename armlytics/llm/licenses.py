"""License notices in documents, found by diagonal voting.

Every ``k`` consecutive words of a document vote for the places of a license
text at which the same words stand. Votes of one copied passage share a
diagonal, the document position less the license position. For notices,
neighbouring diagonals are merged, so that one with a few words added or left
out stays one span, and the words along them are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from armlytics.llm.text import WORD, Words, chunks, shingles, signed, text_column

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Passages of well-known licenses and their notices, which are also found with small changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose": "gpl",
    "the gnu general public license is a free copyleft license for software and other kinds of works": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means": "unlicense",
    "this work is licensed under a creative commons attribution": "cc-by",
    "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons attribution": "cc-by",
}
#: Words in a row that have to be intact somewhere in a changed notice.
SEED_WORDS = 3


def _template_grams(templates: Mapping[str, str], k: int) -> list[tuple[int, int, int, str, int]]:
    """``(gram, template, position, label, grams in the template)``."""
    rows = []
    for number, (text, label) in enumerate(templates.items()):
        data = np.frombuffer(text.encode(), np.uint8)
        words = Words(data, np.array([0, len(data)]), WORD)
        grams, _ = shingles(words.hashes(), words.cuts, k)
        rows += [(gram, number, at, label, len(grams)) for at, gram in enumerate(signed(grams).tolist())]
    return rows


def find_spans(documents: DataFrame, templates: Mapping[str, str], k: int) -> DataFrame:
    """Places of ``documents(doc_id, text)`` that hold a whole template, and the word count of every document.

    Returns ``(doc_id, n_words, label, first_word, coverage)``, with one row of
    NULL label for each document. NULL text has no words.
    """
    spark = documents.sparkSession
    rows = _template_grams(templates, k)
    known = np.unique(np.array([row[0] for row in rows], np.int64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, _, data, borders in chunks(text_column(batch)):
                words = Words(data, borders, WORD)
                full = words.counts >= k
                grams, cuts = shingles(words.hashes(), words.cuts, k)
                grams = signed(grams)
                hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams)
                text = np.searchsorted(cuts, hits, "right") - 1
                hits, text = hits[full[text]], text[full[text]]
                every = np.arange(len(full))
                yield pa.record_batch({
                    "doc_id": ids.take(pa.array(row + np.concatenate((every, text)))),
                    "n_words": words.counts[np.concatenate((every, text))].astype(np.int64),
                    "gram": pa.array(np.concatenate((np.zeros(len(every), np.int64), grams[hits])), mask=np.arange(len(every) + len(hits)) < len(every)),
                    "place": np.concatenate((np.full(len(every), -1), hits - cuts[text])).astype(np.int64),
                })

    kind = documents.schema["doc_id"].dataType.simpleString()
    grams = documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words long, gram long, place long")
    places = spark.createDataFrame(rows, "gram long, template int, position long, label string, length int")
    votes = grams.join(F.broadcast(places), "gram", "left").where("place < 0 or template is not null")
    diagonal = F.col("place") - F.col("position")
    by_diagonal = votes.groupBy("doc_id", "n_words", "template", "label", "length", diagonal.alias("diagonal")).agg(
        F.count_distinct("position").alias("votes"), F.min("place").alias("first_word")
    )
    coverage = F.col("votes") / F.col("length")
    return by_diagonal.where(F.col("label").isNull() | (coverage >= 1)).select(
        "doc_id", "n_words", "label", F.when(F.col("label").isNotNull(), F.col("first_word")).alias("first_word"), F.when(F.col("label").isNotNull(), coverage).alias("coverage")
    )


def find_notices(documents: DataFrame, notices: Mapping[str, str], min_coverage: float, max_shift: int = 3) -> DataFrame:
    """``(doc_id, label, coverage)`` for the notices in ``documents(doc_id, text)``, also with changed words.

    Diagonals at most ``max_shift`` words apart are one span. Its coverage is the
    share of the notice's words that stand in their place on one of them.
    """
    texts = []
    for notice in notices:
        data = np.frombuffer(notice.encode(), np.uint8)
        texts.append(Words(data, np.array([0, len(data)]), WORD).hashes())
    labels, length, word = np.array(list(notices.values())), np.array([len(x) for x in texts]), np.concatenate(texts)
    begin = np.cumsum(length) - length
    # As many words as an unbroken part of the notice needs to hold that share of its runs of four words.
    needed = min_coverage * (length - 3) + 3
    seed, cuts = shingles(word, np.append(begin, len(word)), SEED_WORDS)
    order = np.argsort(seed, kind="stable")
    of = np.repeat(np.arange(len(length)), np.diff(cuts))[order]
    seed, position = seed[order], (np.arange(len(seed)) - np.repeat(cuts[:-1], np.diff(cuts)))[order]

    def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of its group, and its own within the group, for each of so many members."""
        group = np.repeat(np.arange(len(counts)), counts)
        return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, borders in chunks(text_column(batch)):
                words = Words(data, borders, WORD)
                hashes = words.hashes()
                grams, at = shingles(hashes, words.cuts, SEED_WORDS)
                low = np.searchsorted(seed, grams)
                hits = np.flatnonzero(seed[np.minimum(low, len(seed) - 1)] == grams)
                hit, nth = spread(np.searchsorted(seed, grams[hits], "right") - low[hits])
                match, hit = low[hits][hit] + nth, hits[hit]
                text = np.searchsorted(at, hit, "right") - 1
                votes = np.unique(np.stack((text, of[match], hit - at[text] - position[match])), axis=1)
                text, notice, diagonal = votes
                new = (np.diff(text, prepend=-1) != 0) | (np.diff(notice, prepend=-1) != 0) | (np.diff(diagonal, prepend=0) > max_shift)
                span, first = np.cumsum(new) - 1, np.flatnonzero(new)
                vote, place = spread(length[notice])
                there = diagonal[vote] + place
                inside = (there >= 0) & (there < words.counts[text[vote]])
                vote, place, there = vote[inside], place[inside], there[inside]
                same = hashes[words.cuts[text[vote]] + there] == word[begin[notice[vote]] + place]
                found = np.unique(span[vote[same]] * int(length.max()) + place[same]) // int(length.max())
                covered = np.bincount(found, minlength=len(first))
                kept = covered >= needed[notice[first]]
                text, notice = text[first[kept]], notice[first[kept]]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(row + text)),
                    "label": pa.array(labels[notice].tolist(), pa.string()),
                    "coverage": covered[kept] / length[notice],
                })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, label string, coverage double")


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, min_coverage: float = 0.6) -> DataFrame:
    """License labels of every document, by exact phrases and by notices with small changes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the phrases; ``labels`` adds those of the notices. The score is 1
    with a phrase, else the best coverage of a notice, else 0. Documents without
    text, or without a license, have zero counts, NULL places and empty labels.
    """
    exact = find_spans(documents, phrases, 2).select("*", F.lit(True).alias("base"))
    loose = find_notices(documents, notices, min_coverage).select(
        "doc_id", F.lit(None).cast("long").alias("n_words"), "label", F.lit(None).cast("long").alias("first_word"), "coverage", F.lit(False).alias("base")
    )
    place = F.when(F.col("base"), F.col("first_word"))
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    return exact.union(loose).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(F.col("base"), F.col("label"))).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        joined(F.collect_set(F.when(F.col("base"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.max("coverage"), F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))

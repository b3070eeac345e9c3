"""Shared passages against a plain search for every window of words, on small made-up texts."""

import random
import re

import numpy as np
import pytest

from armlytics.llm.decontamination import SPAN_WORDS, find_leaks, winnow

LOWER = {c: c + 32 for c in range(65, 91)}
DOCUMENTS, BENCHMARK = "doc_id long, text string, row int, hash string", "item_id long, text string, near int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_leaks(text, benchmark):
    """``(n_words, covered words, items)`` of one text."""
    own, hit, items = words(text), set(), set()
    for item, passage in benchmark:
        wanted = words(passage)
        span = min(SPAN_WORDS, len(wanted))
        windows = {tuple(wanted[i : i + span]) for i in range(len(wanted) - span + 1)} if span else set()
        found = [i for i in range(len(own) - span + 1) if tuple(own[i : i + span]) in windows]
        hit.update(j for i in found for j in range(i, i + span))
        items |= {item} if found and item is not None else set()
    return len(own), sorted(hit), sorted(items)


@pytest.mark.parametrize("vocabulary", [3, 40])
def test_matches_plain_search(spark, vocabulary):
    draw = random.Random(vocabulary)
    # Made up for the test. With few different words, stretches repeat and overlap.
    text = lambda n: " ".join(draw.choice(("w{}", "W{}", "é{}", "{}"))[:].format(draw.randrange(vocabulary)) for _ in range(n))
    benchmark = [(i, text(n)) for i, n in enumerate((1, 2, 4, 5, 6, 9, 10, 11, 15, 40, 40))] if vocabulary > 3 else [(i, text(n)) for i, n in enumerate((9, 12, 30))]
    benchmark += [(50, None), (51, " - "), (None, text(12)), (52, benchmark[-1][1]), (52, benchmark[-1][1])]
    texts = [None, "", "...", *(text(n) for n in (1, 5, 9, 10, 11, 300))]
    for _, passage in benchmark:
        cut = words(passage)
        texts += [f"{text(7)}, {passage} {text(3)}", " - ".join(cut[1:]), f"{' '.join(cut[:10])} {text(4)} {' '.join(cut[-10:])}", passage]
    texts += [text(60_000)] if vocabulary > 3 else []
    documents = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], DOCUMENTS).repartition(3)
    got = {r.doc_id: r for r in find_leaks(documents, spark.createDataFrame([(*b, 0) for b in benchmark], BENCHMARK)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        n_words, hit, items = plain_leaks(t, benchmark)
        assert got[i].n_words == n_words and got[i]["items"] == items, t
        assert [w for s in got[i].stretches for w in range(s["first"], s["last"] + 1)] == hit
        assert all(a["last"] + 1 < b["first"] for a, b in zip(got[i].stretches, got[i].stretches[1:]))


def test_repeated_rows_and_empty_tables(spark):
    passage = "made up passage of ten words that stands in both tables"
    documents = spark.createDataFrame([(1, passage, 1, None)] * 3 + [(None, passage, 1, None)], DOCUMENTS)
    benchmark = spark.createDataFrame([(7, passage, 0)], BENCHMARK)
    assert [(r["items"], r.n_words) for r in find_leaks(documents, benchmark).collect()] == [([7], 11)] * 4
    assert [(r["items"], r.stretches) for r in find_leaks(documents, benchmark.limit(0)).collect()] == [([], [])] * 4
    assert find_leaks(documents.limit(0), benchmark).count() == 0


def test_every_long_enough_stretch_has_a_common_choice():
    draw = np.random.default_rng(5)
    for span in range(1, SPAN_WORDS + 1):
        shared = draw.integers(0, 4, span).astype(np.uint64)
        chosen = []
        for _ in range(2):
            text = np.concatenate((draw.integers(0, 4, 30).astype(np.uint64), shared, draw.integers(0, 4, 30).astype(np.uint64)))
            places, hashes = winnow(text, np.full(len(text), len(text)), span)
            chosen.append({(p - 30, h) for p, h in zip(places.tolist(), hashes.tolist()) if 30 <= p < 30 + span})
        assert chosen[0] & chosen[1]

"""Differences between sources against a plain count of every term, on small made-up texts."""

import re
from collections import Counter, defaultdict

import duckdb
from conftest import data_dir
from helpers import assert_same_rows

from armlytics.llm.source_divergence import SOURCE_DIVERGENCE_SQL, document_source_divergence, source_divergence

LOWER = {c: c + 32 for c in range(65, 91)}
COLUMNS = "doc_id long, text string, lang string, source string, rows int, term string"


def plain_divergence(documents, min_documents, top):
    """The expected rows for ``(text, lang, source)``."""
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in documents:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
        sources[lang].add(source)
    found = []
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= min_documents]

        def shares(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (size + 5 * len(kept)) for t in kept}

        usual = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in names - {s}]
            terms = [(own[s][t] - usual[t], t) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, items, last in (("pair", pairs, len(pairs)), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(items[:last])]
    return sorted(found)


def test_matches_plain_counts(spark):
    # Made up for the test: terms spread over several chunks, NULLs, repeated rows, ties and a long text.
    texts = ["One, two; THREE", "one. two three-three", "(one) über 4two", "ÜBER über", None, "", "1 2 - !", "one one one", "x" * 70_000 + " one", "two " * 9_000]
    rows = [(i, text, (None, "en", "de")[i % 3], (None, "a", "b", "ç")[i * 7 % 4], 1, "clash") for i, text in enumerate(texts * 7)]
    rows += [(99, "one two", "en", "a", 1, None)] * 3 + [(100, None, "xx", "a", 1, None), (101, "alone", "xx", "b", 1, None)]
    documents = spark.createDataFrame(rows, COLUMNS).repartition(5)
    for min_documents in (1, 4, 9):
        got = source_divergence(documents, min_documents, top_terms=2)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(tuple(r) for r in got.collect()) == plain_divergence([r[1:4] for r in rows], min_documents, 2)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_documents_match_sql(spark):
    base = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet')")
    got = document_source_divergence(spark, base).collect()
    assert_same_rows(got, con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert {r.part for r in got} == {"pair", "term"}

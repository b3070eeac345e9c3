"""Corpus operators against plain Python, on small made-up tables with odd rows."""

import hashlib
import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import tiktoken
from conftest import data_dir
from helpers import edited_versions
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from armlytics.llm import bpe, context_tree, fingerprints, language, licenses, mixing, near_duplicates, small_worlds, toxicity, url_templates

LOWER = {c: c + 32 for c in range(65, 91)}
COLUMNS = "doc_id long, text string, lang string, source string, score double, rare int"
# Made up for the tests: NULL, empty, blank, symbols only, one word, repeats, and one long text.
STORY = " ".join(f"word{i} the Cat sat on mat{i % 7}" for i in range(40))
ODD = [None, "", " \n ", "½ ²!", "Hello", "Hello", STORY, STORY, STORY.replace("word3 ", "other "), "MIT License\nÀ la carte", "x " * 30_000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i * 3, t, "en" if i % 2 else None, None if i % 3 else "a", 0.5, 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def vocabulary():
    with open(bpe.rank_file_in(), "rb") as f:
        return bpe.Vocabulary.parse(f.read())


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_languages(spark, odd, none):
    texts = {"en": "the cat sat with the other one", "fr": "le chat dort sur la chaise"}
    labelled = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate([*texts.items()] * 20)], "doc_id long, text string, lang string")
    filters = language.learn_filters(labelled)
    got = by_id(language.identify_language(labelled, filters))
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, lang in enumerate([*texts] * 20))
    assert [by_id(language.identify_language(odd, filters))[i * 3].lang_pred for i in range(4)] == ["und"] * 4
    assert {r.lang_pred for r in language.identify_language(odd, language.learn_filters(none)).collect()} == {"und"}
    assert language.identify_language(none, filters).count() == 0


def test_signs_without_letters_have_no_language(spark):
    # Made up: the training text holds such signs too.
    signs = ["😀", "—", "12 — 34", "½"]
    labelled = spark.createDataFrame([(i, f"the cat {signs[i % 4]} sat 12 — 34 on it", "en") for i in range(40)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([*enumerate(signs), (9, "é 12")], "doc_id long, text string")
    got = by_id(language.identify_language(asked, language.learn_filters(labelled)))
    assert [(got[i].lang_pred, got[i].score) for i in range(4)] == [("und", 0.0)] * 4 and got[9].lang_pred == "en"


def test_held_out_languages_and_toxicity(spark):
    base = data_dir("sf0.1")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    held = [r for r in language.document_languages(spark, base).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held]) > 0.97
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    scores = [(r.score, toxic[r.doc_id]) for r in toxicity.document_toxicity(spark, base).collect() if r.held_out and r.doc_id in toxic]
    bad, good = [s for s, t in scores if t], [s for s, t in scores if not t]
    assert np.mean([(b > g) + (b == g) / 2 for b in bad for g in good]) > 0.95


def test_toxicity_without_examples(spark, odd, none):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for documents in (odd, none):
        scored = toxicity.score_toxicity(odd, toxicity.learn_toxicity(documents, labels)).collect()
        assert len(scored) == len(ODD) and all(0 <= r.score < 0.5 for r in scored)


def test_mix_meets_its_targets(spark, none):
    rows = [(i, "w " * (1 + i * 37 % 50), [None, "a", "b", "c"][min(3, i % 9)]) for i in range(900)]
    documents = spark.createDataFrame([*rows, (900, None, "d"), (901, "", "d")], "doc_id long, text string, source string")
    mixed = by_id(mixing.mix_sources(documents))
    assert len(mixed) == 902 and all(0 <= r.copies <= 3 for r in mixed.values())
    source, size, taken, target = dict((r[0], r[2]) for r in rows), Counter(), Counter(), {}
    for i, s in source.items():
        size[s] += mixed[i].size
        taken[s] += mixed[i].size * mixed[i].copies
        target[s] = mixed[i].target
    want, left, weight = {}, sum(size.values()), {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    full = {"d"}
    while True:
        share = (left - sum(3 * size[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        over = {s for s, w in weight.items() if s not in full and share * w > 3 * size[s]}
        if not over:
            break
        full |= over
    want = {s: 3 * size[s] if s in full else share * weight[s] for s in size}
    assert all(math.isclose(target[s], want[s]) and abs(taken[s] - want[s]) <= 25 for s in size)
    assert mixing.mix_sources(none).count() == 0


def test_mix_tilts_rates_by_length(spark):
    rows = [(i, "w " * (1 + i % 40), "abc"[i % 3]) for i in range(2400)]
    mixed = by_id(mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    copies = lambda source, long: np.mean([r.copies for i, r in mixed.items() if "abc"[i % 3] == source and (r.size > 20) == long])
    # "a" has to shrink and "c" has to grow, which takes the fewest changes with long documents.
    assert copies("a", True) < copies("a", False) - 0.1 and copies("c", True) > copies("c", False) + 0.1
    sizes, n = np.arange(1.0, 41), np.full(40, 20.0)
    for share in (0.01, 0.5, 1.0, 1.5, 2.9, 2.9999):
        rate = np.minimum(3, np.exp(mixing.solve_tilt(sizes, n, share * (sizes * n).sum()) * sizes))
        assert math.isclose((rate * sizes * n).sum(), share * (sizes * n).sum(), rel_tol=1e-8)


def test_near_duplicates(odd, none):
    got = by_id(near_duplicates.near_duplicate_classes(odd))
    assert [got[i * 3].class_id // 3 for i in range(len(ODD))] == [0, 1, 2, 3, 4, 4, 6, 6, 6, 9, 10]
    assert all(r.kept == (r.class_id == r.doc_id) for r in got.values())
    assert near_duplicates.near_duplicate_classes(none).count() == 0


def test_no_link_of_a_chain_of_versions_is_lost(spark):
    """Made-up texts, each edited from the one before: most are near their neighbours only, not a common leader."""
    rows = edited_versions()
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    bags = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in (text.split() for _, text in rows)]
    near = [(a, b) for a, x in enumerate(bags) for b, y in enumerate(bags[:a]) if len(x & y) >= 0.82 * len(x | y)]
    assert len(near) > 250 and [pair for pair in near if got[pair[0]] != got[pair[1]]] == []


def test_texts_with_much_in_common_are_compared_only_if_they_may_be_similar(spark):
    # Made up: 150 copies of one text, each with 9 to 12 words of its own, and for every tenth a slightly changed, shortened copy.
    draw, rows = random.Random(5), []
    base = [f"w{i}" for i in range(300)]
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(300), draw.randrange(9, 13)):
            words[at] = f"x{draw.randrange(10**6)}"
        rows.append((len(rows), " ".join(words)))
        if i % 10 == 0:
            words[draw.randrange(300)] = "changed"
            rows.append((len(rows), " ".join(words[: draw.randrange(260, 300)])))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    bags = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in (text.split() for _, text in rows)]
    similar = {(a, b) for a in range(len(rows)) for b in range(a + 1, len(rows)) if len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b])}
    rarity = near_duplicates.learn_rarity(texts)
    docs = near_duplicates._signatures(texts, rarity).select(F.col("doc_id").alias("doc"), F.col("doc_id").alias("part"), "kinds", "weight")
    pairs = {tuple(r) for r in near_duplicates._pairs_to_compare(docs, texts, rarity, 0.8).collect()}
    assert len(similar) >= 15 and similar <= pairs and len(pairs) < len(rows) * 5


def test_near_duplicates_of_near_duplicates(spark):
    # Each text is like the two before and after it, and no text is like all others.
    words = [f"w{i}" for i in range(1000)]
    rows = [(i, " ".join(words[20 * i : 20 * i + 400])) for i in range(16)] + [(99, " ".join(words[-250:]))]
    got = by_id(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.class_id for i, r in got.items()} == dict.fromkeys(range(16), 0) | {99: 99}


def test_edited_copies_of_a_very_common_text(spark):
    # Most rows share one text, so what an edited copy has of its own outweighs what it shares.
    common = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(common)) for i in range(60)]
    rows += [(100 + i, " ".join(common[:365] + [f"own{i}x{j}" for j in range(35)])) for i in range(60)]
    rows += [(200 + i, " ".join(f"other{i}x{j}" for j in range(50))) for i in range(60)]
    got = by_id(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.class_id for i, r in got.items()} == {i: i if i >= 200 else 0 for i, _ in rows}


def test_urls(spark):
    urls = [None, "nothing", "http://A.net/x", "https://b.example.net/en/1?q", "http://example.net", "x://notexample.com/de/", "x://a.example.com/de/#f"]
    got = by_id(url_templates.judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string")))
    assert [tuple(got[i])[1:] for i in range(7)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "/x", "net/", "block"), ("b.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "", None, "allow"), ("notexample.com", "/de/", None, "allow"), ("a.example.com", "/de/", "example.com/de/", "block")]


def test_a_mostly_blocked_template_is_rejected(spark):
    rows = [("h", f"/ads/{i}", "block" if i < 20 else None) for i in range(40)] + [("h", f"/news/{i}", None) for i in range(40)]
    judged = spark.createDataFrame(rows, "host string, path string, verdict string").selectExpr("host", "regexp_replace(path, '[0-9]+', '#') AS shape", "verdict")
    assert [tuple(r) for r in url_templates.rejected_shapes(judged).collect()] == [("h", "/ads/#")]


def plain_templates(shapes, many, min_share):
    """The template of each shape of one host, from ``{shape: (urls, judged, blocked)}``."""
    done = {}

    def grow(prefix, endings):
        if len({tuple(rest) for rest, _ in endings}) <= many:
            done.update({shape: "/".join([*prefix, *rest]) for rest, shape in endings})
            return
        groups = {}
        for rest, shape in endings:
            groups.setdefault(rest[0] if rest else None, []).append((rest[1:], shape))
        sums = {segment: [sum(shapes[shape][i] for _, shape in part) for i in range(3)] for segment, part in groups.items() if segment is not None}
        urls, judged, blocked = (sum(x[i] for x in sums.values()) for i in range(3))
        merged = {}
        for segment, part in groups.items():
            name = segment
            if segment is not None and len(sums) > many and sums[segment][0] < min_share * urls:
                n, share = sums[segment][1], blocked / judged if judged else 0
                if not n or abs(sums[segment][2] / n - share) <= 1.96 * math.sqrt(share * (1 - share) / n):
                    name = "*"
            merged.setdefault(name, []).extend(part)
        for name, part in merged.items():
            grow(prefix if name is None else [*prefix, name], part)

    grow([""], [(shape.removeprefix("/").replace("*", "%2A").split("/"), shape) for shape in shapes])
    return done


def test_path_templates(spark):
    # Made-up hosts: users with pages of their own, a few sections, one deep path that all share, and odd paths.
    rng = np.random.default_rng(3)
    rows = [("big", f"/u/{name}/{page}", verdict) for name in map("n{}".format, range(90)) for page in ("home", "ads/x")[: 1 + rng.integers(2)]
            for verdict in rng.choice(["block", "allow", ""], size=rng.integers(1, 4), p=[0.5, 0.2, 0.3] if name[-1] != "7" else [0, 1, 0])]
    rows += [("big", path, "") for path in ("", "/", "//", "/u", "/u/*", "/u/*/home", "/about", "/u//home") for _ in range(5)]
    rows += [("deep", "/a" * 400 + f"/{i}x/end", "block" if i < 20 else "") for i in range(30)] + [("small", f"/{x}/1", "block" if x == "de" else "") for x in ("de", "fr", "es")]
    judged = spark.createDataFrame(rows, "host string, shape string, verdict string").selectExpr("host", "shape", "nullif(verdict, '') AS verdict")
    got = {(r.host, r.shape): r.template for r in url_templates.path_templates(judged, 20, 0.05).collect()}
    expected = {}
    for host in ("big", "deep", "small"):
        counts = {}
        for _, shape, verdict in (r for r in rows if r[0] == host):
            old = counts.get(shape, (0, 0, 0))
            counts[shape] = (old[0] + 1, old[1] + (verdict != ""), old[2] + (verdict == "block"))
        expected |= {(host, shape): t for shape, t in plain_templates(counts, 20, 0.05).items()}
    assert got == expected
    assert got["big", "/u/n1/home"] == "/u/*/home" and got["small", "/de/1"] == "/de/1"
    rejected = {tuple(r) for r in url_templates.rejected_shapes(judged, min_share=0.05).collect()}
    assert {(h, s) for h, s in rejected if h != "big"} == {("deep", "/a" * 400 + f"/{i}x/end") for i in range(30)}


def test_few_pages_are_not_blocked_for_their_neighbours(spark):
    urls = [f"http://{host}.example.com/{lang}/{i}" for host in ("blog", "www") for lang in ("de", "fr", "es", "en") for i in range(3)] * 2
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, "http://blog.example.com/" + "fr/" * 5000])], "page_id long, url string, host string")
    got = by_id(url_templates.judge_urls(pages))
    assert all(got[i].verdict == ("block" if "/de/" in u else "allow") for i, u in enumerate(urls)) and got[len(urls)].verdict == "allow"
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_a_far_off_id_fills_no_group(spark):
    rows = spark.range(20_000).union(spark.sql("SELECT 1L << 60")).withColumnRenamed("id", "doc_id")
    group = fingerprints._group_of(rows, 0, 1 << 60, 20_001)
    sizes = [r["count"] for r in rows.groupBy(group.alias("group")).count().collect()]
    assert max(sizes) <= 2 * fingerprints.GROUP
    following = {r.doc_id: r.next_doc_id for r in fingerprints.with_next(rows, ["doc_id"]).collect()}
    assert following == {1 << 60: 19_999, 0: 1 << 60} | {i: i - 1 for i in range(1, 20_000)}


def test_license_phrases(spark, odd):
    texts = ["CC-BY cc by, mit license", "GNU General\nPublic license", "", None, "by cc", "cc by cc by",
             "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software and associated documentation files"]
    got = by_id(licenses.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        words = word.findall((text or "").translate(LOWER))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert tuple(got[i])[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
    assert got[6].labels == "mit" and got[6].base_labels == ""
    assert licenses.scan_licenses(odd).count() == len(ODD)


def test_changed_license_notices(spark):
    # Made up from known notices, with words changed, left out or added.
    texts = {
        "This work is licensed under the Creative Commons Attribution": "cc-by",
        "This is free and unencumbered code released into the public domain.": "unlicense",
        "Section 2. The above copyright notice and this permission notice must be included in all copies or large portions of the Software.": "mit",
        "Redistributions of source code must retain the copyright notice, this list of conditions and the following disclaimer.": "bsd",
        "This work is licensed under a contract with the publisher": "",
        "He was free to copy the list of conditions": "",
    }
    got = by_id(licenses.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    assert [got[i].labels for i in range(len(texts))] == [*texts.values()]


def test_long_texts_keep_all_anchors(spark):
    # Two long texts that share one passage of 50 words, and a copy with one changed word.
    passage = [f"shared{i}" for i in range(50)]
    texts = [[f"{name}{i}" for i in range(5000)] for name in "ab"]
    texts = [texts[0] + passage, texts[1][:100] + passage + texts[1][100:], texts[0][:2500] + ["new"] + texts[0][2501:] + passage]
    rows = spark.createDataFrame([(i, " " + " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    a, b, edited = ({x["hash"]: x["place"] for x in r.anchors} for r in fingerprints.with_syncmers(rows, "text", "anchors").orderBy("doc_id").collect())
    common = a.keys() & b.keys()
    assert len(common) > 10 and {a[h] - b[h] for h in common} == {4900}
    assert a != edited and len(a.keys() ^ edited.keys()) <= 10


def test_likeness_lines_anchors_up(spark):
    # Made up: a text, itself with ten words put in, the same sentences in another order, and another text.
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in rng.integers(0, 5000, 900)]
    texts = [words, words[:450] + ["new"] * 10 + words[450:], [w for i in rng.permutation(90) for w in words[i * 10 : i * 10 + 10]], [f"v{w}" for w in words]]
    rows = spark.createDataFrame([(i, " ".join(words), " ".join(t)) for i, t in enumerate(texts)], "doc_id long, a string, b string")
    anchored = fingerprints.with_syncmers(fingerprints.with_syncmers(rows, "a", "left"), "b", "right")
    got = fingerprints.likeness(anchored, "left", "right", "near").orderBy("doc_id").collect()
    for r in got:
        a, b = ({x["hash"]: x["place"] for x in reversed(side)} for side in (r.left, r.right))
        both = [h for h in dict.fromkeys(x["hash"] for x in r.left) if h in b]
        shifts = {a[h] - b[h] for h in (both[0], both[(len(both) - 1) // 2], both[-1])} if both else set()
        here, there = {(x["place"], x["hash"]) for x in r.left}, [(x["place"], x["hash"]) for x in r.right]
        lined = here & {(place + shift, h) for place, h in there for shift in shifts}
        assert r.near == pytest.approx(len(lined) / (len(r.left) + len(r.right) - len(lined)))
    assert got[0].near == 1 and got[1].near > 0.9 and got[2].near < 0.1 and got[3].near == 0


def test_fingerprints(odd, none):
    got = by_id(fingerprints.fingerprint_documents(odd))
    texts = [t or "" for t in ODD][::-1]
    for i, (text, following) in enumerate(zip(texts, texts[1:] + texts[:1])):
        cut, row = len(text) // 3, got[(len(texts) - 1 - i) * 3]
        edited = text[: len(text) - cut] + following[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert got[18].fingerprint == got[21].fingerprint and got[18].near_edited > got[18].near_next
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(20, 16))
    vectors = [(centre[i % 20] + rng.normal(size=16) * 0.12).tolist() for i in range(600)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(600, vectors[0], 0), (601, vectors[0], None), (602, [0.0] * 16, 0), (603, None, 0), (604, [None] * 16, 0), (605, [math.nan] * 16, 0)]
    got = by_id(small_worlds.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), shard_size=100))
    unit = np.array(vectors + [vectors[0]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([i % 2 for i in range(600)] + [0])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(601, dtype=bool)
    assert sum(got[i].n_links for i in range(601)) >= 0.99 * linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(601))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(601, 606))


def test_scores(odd, none):
    got = by_id(context_tree.score_documents(odd, F.expr("doc_id < 27")))
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for t in ODD]
    counts = Counter(t for text in tokens[:9] for t in text)
    total = sum(counts.values())
    for i, text in enumerate(tokens):
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in text)
        assert math.isclose(got[i * 3].base_score, base, rel_tol=1e-9) and got[i * 3].score < 0
        assert (got[i * 3].n_tokens, got[i * 3].n_known, got[i * 3].train_tokens) == (len(text), sum(counts[t] > 0 for t in text), total)
    assert context_tree.score_documents(none, F.lit(True)).count() == 0


def test_chances_of_all_next_bytes_add_up_to_one(spark, odd):
    counted = context_tree.gram_counts(odd.withColumn("learn", F.expr("doc_id < 27")), 3)
    every = spark.range(256).withColumnRenamed("id", "byte")
    contexts = counted.selectExpr("gram >> 8 AS context").union(spark.sql("SELECT 1L")).distinct().crossJoin(every)
    grams = contexts.selectExpr("context * 256 + byte AS gram", "0L AS n").union(counted).groupBy("gram").agg({"n": "sum"}).toDF("gram", "n")
    chances = context_tree.gram_logs(grams, 3).selectExpr("gram >> 8 AS context", "power(10, log) AS p").groupBy("context").agg({"p": "sum"}).collect()
    assert len(chances) > 100 and np.allclose([r[1] for r in chances], 1, atol=1e-9)


def test_scores_know_rare_contexts(spark):
    # "qzjxw" precedes 3 of about 400,000 bytes, and always a "k".
    rows = [(i, "the cat sat on the mat and " * 150) for i in range(100)] + [(100 + i, f"{i} qzjxwk") for i in range(3)] + [(200, "qzjxwk"), (201, "qzjxwm")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(context_tree.score_documents(documents, F.expr("doc_id < 200")))
    assert got[200].score > got[201].score + 1


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(text=st.text(alphabet=st.sampled_from(" \n\tabst'sT1é\u3000中🙂.!"), max_size=40), more=st.text(max_size=8), at=st.integers(0, 40))
def test_tokens_equal_the_library(vocabulary, text, more, at):
    library = tiktoken.Encoding("bytes", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    ids = library.encode_ordinary(text)
    assert vocabulary.encoder(bpe.SPLIT_PATTERN).encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    edited = bpe.PrefixEncoding(vocabulary, text.encode())
    edited.append(more.encode())
    start = min(at, len(edited.text))
    edited.replace(start, min(start + 2, len(edited.text)), b"edit")
    assert edited.ids() == bpe.PrefixEncoding(vocabulary, edited.text).ids()


def test_token_round_trip(odd, none):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = by_id(bpe.decode_ids(bpe.encode_texts(odd, rank_file), rank_file))
    assert [got[i * 3].decoded.decode() for i in range(len(ODD))] == [t or "" for t in ODD]
    assert bpe.encode_texts(none, rank_file).count() == 0

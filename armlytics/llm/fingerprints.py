"""Document fingerprints from closed syncmers.

A run of five words is kept if the least hash among its pairs of neighbouring
words is that of its first or last pair. The choice depends on the five words
alone, not on what stands around them, so an edit disturbs only the runs that
touch it. A fingerprint holds every kept run with its place, so that passages two
texts share can be lined up, however long the texts. Everything is expressed in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from armlytics.llm.tables import materialise

#: Documents in a group of neighbouring ids.
GROUP = 2000
#: Stretches with about equally many ids, however uneven these are.
STRETCHES = 1000


def with_syncmers(documents: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text``: an array of ``(place, hash)`` in text order.

    The place is the number of the run's first word, from 0. A text without a
    kept run, such as one of fewer than five words, gets the hash of the whole
    text, so equal texts always have equal fingerprints.
    """
    pairs, runs = f"{name}_pairs", f"{name}_runs"
    words = F.transform(F.split(F.regexp_replace(text, r"^\s+", ""), r"\s+"), lambda word: F.xxhash64(word))
    at = lambda i: F.get(pairs, i)
    anchor = lambda place, run: F.struct(place.cast("int").alias("place"), run.alias("hash"))
    inner = lambda i: F.least(at(i + 1), at(i + 2))
    kept = lambda pair, i: F.when(at(i + 3).isNotNull() & (F.least(pair, at(i + 3)) <= inner(i)), anchor(i, F.xxhash64(pair, at(i + 2), at(i + 3))))
    return (
        documents.withColumn(pairs, words)
        .withColumn(pairs, F.zip_with(pairs, F.slice(pairs, F.lit(2), F.size(pairs)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))
        .withColumn(runs, F.transform(pairs, kept))
        .withColumn(name, F.array_compact(runs))
        .withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(anchor(F.lit(0), F.xxhash64(text)))))
        .drop(pairs, runs)
    )


def likeness(documents: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add column ``name``: the share of the anchors of ``a`` and ``b`` that line up.

    The first, the middle and the last hash that both hold each give a shift
    between the texts, by where they first stand. An anchor lines up if the other
    text has the same hash at its place under one of these shifts. So chance
    repeats of a phrase hardly count, and a text with a passage put in or taken
    out still matches on both sides of it.
    """
    shared, shifts, lined = (f"{name}_{part}" for part in ("shared", "shifts", "lined"))
    first_place = lambda anchors, x: F.get(F.col(anchors)["place"], (F.array_position(F.col(anchors)["hash"], x) - 1).cast("int"))
    moved = lambda anchors, shift: F.transform(anchors, lambda x: F.xxhash64(x["place"] + shift, x["hash"]))
    at = lambda share: F.get(shared, F.floor((F.size(shared) - 1) * share).cast("int"))
    matched = F.size(lined)
    return (
        documents.withColumn(shared, F.array_intersect(F.col(a)["hash"], F.col(b)["hash"]))
        .withColumn(shifts, F.when(F.size(shared) > 0, F.array_distinct(F.transform(F.array(at(0.0), at(0.5), at(1.0)), lambda x: first_place(a, x) - first_place(b, x)))))
        .withColumn(lined, F.array_distinct(F.flatten(F.transform(F.coalesce(shifts, F.array().cast("array<int>")), lambda s: F.array_intersect(moved(a, F.lit(0)), moved(b, s))))))
        .withColumn(name, matched / (F.size(a) + F.size(b) - matched))
        .drop(shared, shifts, lined)
    )


def printed(anchors: str) -> Column:
    """Each anchor as 24 hexadecimal digits: 8 of its place and 16 of its hash."""
    return F.array_join(F.transform(anchors, lambda x: F.concat(F.lpad(F.hex(x["place"]), 8, "0"), F.lpad(F.hex(x["hash"]), 16, "0"))), "")


def _group_of(documents: DataFrame, low: int, high: int, n: int) -> Column:
    """The number of a document's group; it rises with ``doc_id``."""
    stretches = min(STRETCHES, -(-n // GROUP))
    parts = -(-n // (stretches * GROUP))
    quantiles = documents.agg(F.percentile_approx("doc_id", [i / stretches for i in range(stretches)])).first()[0]
    borders = [*sorted({low, *quantiles}), high + 1]
    stretch = F.size(F.filter(F.lit(borders), lambda border: border <= F.col("doc_id")))
    start, end = F.get(F.lit(borders), stretch - 1), F.get(F.lit(borders), stretch)
    return stretch * parts + F.least(F.floor((F.col("doc_id") - start) / (end - start) * parts), F.lit(parts - 1))


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller ``doc_id``; the last is followed by the first.

    Documents are dealt by id into groups of about ``GROUP``, and the first
    document of each group is also sent to the group before it. So no task needs
    more than a group, except for one that sees a row for each group. Uneven ids
    make uneven groups only within a stretch between two quantiles.
    """
    low, high, n = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    if not n:
        return documents.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    group = _group_of(documents, low, high, n)
    heads = documents.groupBy(group.alias("of")).agg(F.max("doc_id").alias("head"))
    above = Window.orderBy("of")
    guests = materialise(heads.select("head", F.coalesce(F.lead("of").over(above), F.min("of").over(Window.partitionBy())).alias("visits")), "heads")
    own = F.struct(group.alias("group"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("visits").alias("group"), F.lit(True).alias("guest"))
    seats = F.when(F.col("visits").isNull(), F.array(own)).otherwise(F.array(own, visit))
    seated = documents.join(guests, F.col("doc_id") == F.col("head"), "left").select(*documents.columns, F.explode(seats).alias("seat"))
    along = Window.partitionBy("seat.group").orderBy("seat.guest", F.col("doc_id").desc())
    return seated.select("*", *(F.lead(c).over(along).alias(f"next_{c}") for c in columns)).where("not seat.guest").drop("seat")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``documents(doc_id, text)`` and of an edited version of each.

    The edit replaces the last third of a text by the start of the next
    document. Returns ``(doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next)``. NULL counts as empty text.
    """
    texts = with_next(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ["text"])
    cut = F.floor(F.length("text") / 3).cast("int")
    # Fingerprints are larger than texts, so they are made after the shuffle, although the next text's is made twice.
    edited = with_syncmers(with_syncmers(texts, "text", "hashes"), "next_text", "next_hashes").select(
        "doc_id", "hashes", "next_hashes", F.length("text").cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut)).alias("edited"),
    )
    compared = likeness(with_syncmers(edited, "edited", "edited_hashes"), "hashes", "edited_hashes", "near_edited")
    return likeness(compared, "hashes", "next_hashes", "near_next").select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), printed("hashes").alias("fingerprint"),
        printed("edited_hashes").alias("edited_fingerprint"), "near_edited", "near_next",
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document, and how well they survive an edit."""
    return fingerprint_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))

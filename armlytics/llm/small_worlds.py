"""Near-duplicate vectors through hierarchical navigable small-world graphs.

The vectors of each label are dealt into shards, and each shard gets a graph.
Every vector is looked up in every shard of its label with a beam search that
widens while its beam is full of links. Cosines are verified in double
precision, and linked vectors are united into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from armlytics.operators.components import connected_components
from armlytics.llm.tables import materialise
from armlytics.llm.text import mix64

MIN_COSINE = 0.93
#: Links a node keeps on a level, and nodes on a level for each one on the next.
DEGREE, FANOUT = 16, 16
#: Searched at once; bounds the memory of a search.
BATCH = 256
#: Share of true links that a sample of searches must find.
MIN_RECALL = 0.99


def _spread_out(points: np.ndarray, node: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Of each node's candidates, those closer to it than to a better candidate, then the closest others; -1 fills up."""
    near = np.where((near == node[:, None]), -1, near)
    likeness = np.einsum("bd,bcd->bc", points[node], points[near])
    likeness[near < 0] = -np.inf
    order = np.argsort(-likeness, axis=1, kind="stable")
    near, likeness = np.take_along_axis(near, order, 1), np.take_along_axis(likeness, order, 1)
    mutual = np.einsum("bcd,bed->bce", points[near], points[near])
    keep, left = np.zeros(near.shape, bool), np.full(len(near), degree)
    for c in range(near.shape[1]):
        hidden = (keep[:, :c] & (mutual[:, c, :c] > likeness[:, c, None])).any(axis=1)
        keep[:, c] = ~hidden & (near[:, c] >= 0) & (left > 0)
        left -= keep[:, c]
    order = np.argsort(np.where(near < 0, 2, ~keep), axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(near, order, 1)


def _beam(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes found from ``entry`` (one row a query) and their cosines, best first; -1 fills up."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    found = np.full((len(queries), width), -1)
    cosine = np.full((len(queries), width), -np.inf, np.float32)
    done = np.ones((len(queries), width), bool)
    step, fresh = max(2, width // 8), entry
    while True:
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        fresh = np.where(seen[rows, fresh], -1, fresh)
        seen[rows, fresh] = True
        likeness = np.einsum("bd,bcd->bc", queries, points[fresh])
        likeness[fresh < 0] = -np.inf
        every = np.concatenate((cosine, likeness), axis=1)
        order = np.argsort(-every, axis=1, kind="stable")[:, :width]
        found = np.take_along_axis(np.concatenate((found, fresh), axis=1), order, 1)
        done = np.take_along_axis(np.concatenate((done, fresh < 0), axis=1), order, 1)
        cosine = np.take_along_axis(every, order, 1)
        best = np.argsort(done, axis=1, kind="stable")[:, :step]
        node = np.where(np.take_along_axis(done, best, 1), -1, np.take_along_axis(found, best, 1))
        if (node < 0).all():
            return found, cosine
        np.put_along_axis(done, best, True, 1)
        fresh = np.where(node[:, :, None] >= 0, links[node], -1).reshape(len(queries), -1)


class SmallWorld:
    """A graph over unit vectors. Nodes on higher levels come first."""

    def __init__(self, points: np.ndarray, levels: list[np.ndarray] | None = None, width: int = 32) -> None:
        self.points, self.width, self.levels = points, width, levels or []
        if levels is None:
            sizes = [len(points)]
            while sizes[-1] > BATCH:
                sizes.append(max(1, sizes[-1] // FANOUT))
            for size in reversed(sizes):
                self._add_level(size)
            self._audit()

    def _add_level(self, size: int) -> None:
        links = np.full((size, DEGREE), -1)
        upper = len(self.levels[-1]) if self.levels else 0
        self.levels.append(links)
        for first in range(0, size, BATCH):
            node = np.arange(first, min(size, first + BATCH))
            inner = self.points[node] @ self.points[node].T
            np.fill_diagonal(inner, -np.inf)
            near = node[np.argsort(-inner, axis=1)[:, : 2 * DEGREE]]
            if first:
                start = self._descend(self.points[node], len(self.levels) - 1) if upper else np.zeros((len(node), 1), int)
                start = np.where(start < first, start, 0)
                near = np.concatenate((near, _beam(self.points, links, self.points[node], start, self.width)[0]), axis=1)
            links[node] = _spread_out(self.points, node, near, DEGREE)
            self._link_back(links, node)
        for attempt in range(DEGREE):
            known = np.bincount(links[links >= 0], minlength=size)
            lost = np.flatnonzero(known[:size] == 0)
            near = links[lost, attempt]
            lost, near = lost[near >= 0], near[near >= 0]
            if not len(lost):
                break
            # A node that no other links to takes the place of the best-known link of a neighbour.
            links[near, np.where(links[near] >= 0, known[links[near]], size).argmax(axis=1)] = lost

    def _link_back(self, links: np.ndarray, node: np.ndarray) -> None:
        source, target = np.repeat(node, DEGREE), links[node].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        while len(target):
            changed, begin, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(begin, count)
            now = place < DEGREE
            added = np.full((len(changed), DEGREE), -1)
            added[np.repeat(np.arange(len(changed)), count)[now], place[now]] = source[now]
            added[(added[:, :, None] == links[changed][:, None, :]).any(axis=2)] = -1
            for part in range(0, len(changed), 4 * BATCH):
                some = slice(part, part + 4 * BATCH)
                links[changed[some]] = _spread_out(self.points, changed[some], np.concatenate((links[changed[some]], added[some]), axis=1), DEGREE)
            source, target = source[~now], target[~now]

    def _descend(self, queries: np.ndarray, depth: int) -> np.ndarray:
        entry = np.zeros((len(queries), 1), int)
        for links in self.levels[:depth]:
            entry = _beam(self.points[: len(links)], links, queries, entry, 8)[0]
        return entry

    def within(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """``(query, node)`` pairs of at least this cosine. A beam that is full of them is widened."""
        pairs = [np.empty((2, 0), int)]
        for first in range(0, len(queries), BATCH):
            open_rows, width = np.arange(first, min(len(queries), first + BATCH)), self.width
            while len(open_rows):
                part = queries[open_rows]
                found, cosine = _beam(self.points, self.levels[-1], part, self._descend(part, len(self.levels) - 1), min(width, len(self.points)))
                full = (cosine[:, -1] >= least) & (width < len(self.points))
                query, place = np.nonzero((cosine >= least) & ~full[:, None])
                pairs.append(np.stack((open_rows[query], found[query, place])))
                open_rows, width = open_rows[full], width * 4
        return tuple(np.concatenate(pairs, axis=1))

    def _audit(self) -> None:
        """Widen the beam until searches for a sample of the nodes find what comparing all nodes finds."""
        step = max(1, len(self.points) // BATCH)
        sample = self.points[::step][:BATCH]
        # Every node finds itself, so that says nothing about the search.
        true = (sample @ self.points.T >= MIN_COSINE).sum() - len(sample)
        while self.width < len(self.points):
            query, node = self.within(sample, MIN_COSINE)
            if (node != query * step).sum() >= MIN_RECALL * true:
                break
            self.width *= 2


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_shard(group: pd.DataFrame) -> pd.DataFrame:
    """Index the vectors of one shard; ids, copies, vectors and links become one row."""
    group = group.iloc[np.argsort(mix64(group["vec_id"].to_numpy(np.int64).view(np.uint64)))]
    vectors = np.stack(group["embedding"].to_numpy()).astype(np.float64)
    graph = SmallWorld(_unit(vectors).astype(np.float32))
    return pd.DataFrame({
        "label": group["label"].iloc[:1].to_numpy(), "dimensions": [vectors.shape[1]], "shard": group["shard"].iloc[:1].to_numpy(),
        "ids": [group["vec_id"].to_numpy(np.int64).tobytes()], "copies": [group["copies"].to_numpy(np.int64).tobytes()],
        "vectors": [vectors.tobytes()], "links": [[level.astype(np.int32).tobytes() for level in graph.levels]], "width": [graph.width],
    })


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes is connected to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def look_up(least: float):
    """Search a part of one shard's vectors in another shard: links per vector, and enough pairs to connect them."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, other = np.frombuffer(row.ids, np.int64), np.frombuffer(row.other_ids, np.int64)
                mine = _unit(np.frombuffer(row.vectors).reshape(-1, row.dimensions))
                theirs = _unit(np.frombuffer(row.other_vectors).reshape(-1, row.dimensions))
                levels = [np.frombuffer(x, np.int32).reshape(-1, DEGREE).astype(np.int64) for x in row.other_links]
                query, node = SmallWorld(theirs.astype(np.float32), levels, row.other_width).within(mine.astype(np.float32), least - 1e-5)
                exact = np.concatenate([np.empty(0), *(np.einsum("pd,pd->p", mine[query[i : i + 65536]], theirs[node[i : i + 65536]]) for i in range(0, len(query), 65536))])
                keep = (exact >= least) & (ids[query] != other[node])
                query, node = query[keep], node[keep]
                links = np.bincount(query, np.frombuffer(row.other_copies, np.int64)[node], len(ids)).astype(np.int64)
                every = np.concatenate((ids, other))
                root = every[_roots(query, node + len(ids), len(every))]
                tied = np.unique(np.concatenate((query, node + len(ids))))
                yield pd.DataFrame({"vec_id": np.concatenate((ids, every[tied])), "links": np.concatenate((links, np.zeros(len(tied), np.int64))), "tied_to": np.concatenate((ids, root[tied]))})

    return search


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, shard_size: int = 16384, parts: int = 8) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for ``vectors(vec_id, embedding, label)``.

    Vectors link if their labels are equal and their cosine is at least
    ``min_cosine``. Equal vectors are indexed once and counted as often as they
    occur. A vector links with nothing if its label is NULL, or if it is NULL,
    zero or holds NULL or non-finite values; it is its own component.
    """
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    key = F.when(sound, F.struct(F.xxhash64("label", "embedding").alias("one"), F.xxhash64("embedding", "label", F.lit(1)).alias("two")))
    keyed = materialise(vectors.select("vec_id", "label", "embedding", key.alias("key")), "vectors")
    distinct = materialise(
        keyed.where("key is not null").groupBy("key").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding")
        ), "distinct",
    ).withColumn("dimensions", F.size("embedding"))
    sizes = distinct.groupBy("label", "dimensions").agg(F.ceil(F.count("*") / shard_size).alias("shards"))
    dealt = distinct.join(F.broadcast(sizes), ["label", "dimensions"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards"))
    label = vectors.schema["label"].dataType.simpleString()
    shards = materialise(
        dealt.select("label", "dimensions", "shard", "vec_id", "copies", "embedding").groupBy("label", "dimensions", "shard").applyInPandas(
            build_shard, f"label {label}, dimensions int, shard long, ids binary, copies binary, vectors binary, links array<binary>, width int"
        ), "shards",
    )
    other = shards.select("label", "dimensions", *(F.col(c).alias(f"other_{c}") for c in ("ids", "copies", "vectors", "links", "width")))
    # Each task gets only the vectors that it looks up; ids and components are eight bytes long.
    size = F.ceil(F.octet_length("ids") / 8 / parts).cast("int") * 8
    piece = lambda column, part, width: F.substr(column, part * size * width + 1, size * width)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda part: F.struct(piece("ids", part, F.lit(1)).alias("ids"), piece("vectors", part, F.col("dimensions")).alias("vectors")))
    tasks = shards.select("label", "dimensions", F.inline(pieces)).where(F.octet_length("ids") > 0).join(other, ["label", "dimensions"])
    found = materialise(
        tasks.repartition(F.xxhash64("label", "ids", "other_ids")).mapInPandas(look_up(min_cosine), "vec_id long, links long, tied_to long"), "links"
    )
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("tied_to").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    united = distinct.select("key", "vec_id", "copies").join(links, "vec_id").join(components, F.col("vec_id") == F.col("node"), "left").select(
        "key", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key").join(materialise(united, "united"), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))

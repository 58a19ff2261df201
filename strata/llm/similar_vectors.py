"""Link near-duplicate embeddings by cosine, with a navigable small-world graph per shard.

Vectors that may be linked (same label, same length) are dealt into shards. In
each shard, vectors within half the linking angle of an earlier one join its
ball; only the centres of balls become nodes of a hierarchical graph, so
thousands of near copies cost one node. An audit compares links found through
the graph with those of a full scan, for a sample of the vectors that have
links, and the graph is built again with wider beams until enough are found. It
looks vectors up as if they came from another shard.
All vectors are then looked up in every shard of their label, block by block. A
look-up widens its beam until it has seen every centre that can hold linked
vectors; a vector's own ball is known and needs no search.
Of a ball, vectors that must be linked by the triangle inequality are counted
together; for the others the cosine itself decides.
"""

from __future__ import annotations

import heapq
import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.sources.tables import read_input

# A shard's graph goes to the vectors of every shard of its label, so larger shards move less data.
SHARD_VECTORS = 16_000
NEIGHBOURS = 16
BEAM = 48
AUDITED_VECTORS = 200
SCANNED_TOGETHER = 500
LEAST_RECALL = 0.99
MARGIN = 1e-6  # of angles, far above their rounding errors


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; scaled first, so that squares neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angles(cosines) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))


class SmallWorld:
    """Balls of vectors and a hierarchical navigable small-world graph of their centres.

    ``ids`` are in ascending order, so a ball's centre has its smallest id.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: float, beam: int):
        self.ids, self.vectors, self.least, self.beam = ids, vectors, least, beam
        self.reach = math.acos(least)
        self.nearest = math.cos(self.reach / 2)
        self.points = np.empty_like(vectors)
        self.links: list[dict[int, list[int]]] = []
        self.top = None
        balls: list[list[int]] = []
        levels = np.random.default_rng(len(ids)).exponential(1 / math.log(NEIGHBOURS), len(ids)).astype(int)
        for at, vector in enumerate(vectors):
            ranked = self._descend(vector, int(levels[at])) if balls else []
            if ranked and ranked[0][0][0] >= self.nearest:
                balls[ranked[0][0][1]].append(at)
            else:
                self.points[len(balls)] = vector
                self._insert(len(balls), int(levels[at]), ranked)
                balls.append([at])
        self.points = self.points[: len(balls)].copy()
        self.balls = []
        self.home = np.empty(len(ids), int)
        for centre, ball in enumerate(balls):
            self.home[ball] = centre
            angles = _angles(vectors[ball] @ self.points[centre])
            order = np.argsort(angles, kind="stable")
            self.balls.append((np.array(ball)[order], angles[order]))

    def _search(self, vector, starts: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """The nodes closest to ``vector`` that a beam of ``width`` finds on a level, closest first."""
        links, seen = self.links[level], set(starts)
        best = sorted(zip((self.points[starts] @ vector).tolist(), starts))
        ahead = [(-cosine, node) for cosine, node in best]
        heapq.heapify(ahead)
        while ahead:
            cosine, node = heapq.heappop(ahead)
            if len(best) >= width and -cosine < best[0][0]:
                break
            new = [other for other in links[node] if other not in seen]
            if new:
                seen.update(new)
                for item in zip((self.points[new] @ vector).tolist(), new):
                    if len(best) < width or item > best[0]:
                        (heapq.heappush if len(best) < width else heapq.heapreplace)(best, item)
                        heapq.heappush(ahead, (-item[0], item[1]))
        return sorted(best, reverse=True)

    def _descend(self, vector, level: int) -> list[list[tuple[float, int]]]:
        """The closest nodes on levels 0 to ``level``, as far as there are."""
        found, starts = [], [self.top]
        for at in range(len(self.links) - 1, -1, -1):
            ranked = self._search(vector, starts, self.beam if at <= level else 1, at)
            starts = [node for _, node in ranked]
            if at <= level:
                found.append(ranked)
        return found[::-1]

    def _spread(self, ranked: list[tuple[float, int]], most: int) -> list[int]:
        """Close nodes in different directions: each is closer to the new node than to those taken before."""
        taken, rest = [], []
        for cosine, node in ranked:
            if len(taken) == most:
                break
            crowded = taken and (self.points[taken] @ self.points[node]).max() > cosine
            (rest if crowded else taken).append(node)
        return taken + rest[: most - len(taken)]

    def _insert(self, node: int, level: int, ranked: list[list[tuple[float, int]]]) -> None:
        for at in range(level + 1):
            most = NEIGHBOURS * (1 + (at == 0))
            if at == len(self.links):
                self.links.append({})
                self.top = node
            links = self.links[at]
            links[node] = self._spread(ranked[at], NEIGHBOURS) if at < len(ranked) else []
            for other in links[node]:
                links[other].append(node)
                if len(links[other]) > most:
                    own = links[other]
                    cosines = (self.points[own] @ self.points[other]).tolist()
                    links[other] = self._spread(sorted(zip(cosines, own), reverse=True), most)

    def linked(self, vector: np.ndarray, own: int = -1) -> tuple[int, list[int]]:
        """How many other vectors of the shard are linked to ``vector``, and the smallest ids of their balls.

        ``own`` is the vector's place in this shard, if it has one; its own ball is then always among the balls.
        """
        limit = math.cos(min(math.pi, 1.5 * self.reach + MARGIN))
        width, starts = self.beam, [self.top]
        for level in range(len(self.links) - 1, 0, -1):
            starts = [self._search(vector, starts, 1, level)[0][1]]
        while True:
            ranked = self._search(vector, starts, width, 0)
            if len(ranked) < width or ranked[-1][0] < limit:
                break
            width *= 2
        near = {node: cosine for cosine, node in ranked if cosine >= limit}
        if own >= 0:
            near.setdefault(int(self.home[own]), float(self.points[self.home[own]] @ vector))
        count, centres = -int(own >= 0), []
        for node, cosine in near.items():
            members, angles = self.balls[node]
            angle = float(_angles(cosine))
            sure = int(np.searchsorted(angles, self.reach - angle - MARGIN))
            first = max(sure, int(np.searchsorted(angles, angle - self.reach - MARGIN)))
            rest = members[first:]
            found = sure + int(((self.vectors[rest] @ vector >= self.least) | (rest == own)).sum())
            if found:
                count += found
                centres.append(int(self.ids[members].min()))
        return count, centres

    def recall(self) -> float:
        """The share of links to other vectors that look-ups find, for a sample of the vectors that have any.

        The look-ups don't know the vectors' own balls, as those from other shards don't.
        """
        parts = range(0, len(self.ids), SCANNED_TOGETHER)
        true = [(self.vectors[at : at + SCANNED_TOGETHER] @ self.vectors.T >= self.least).sum(axis=1) for at in parts]
        true = np.concatenate(true) - 1
        sample = np.flatnonzero(true > 0)
        sample = sample[:: max(1, len(sample) // AUDITED_VECTORS)]
        if not len(sample):
            return 1.0
        found = 0
        for at in sample:
            count, centres = self.linked(self.vectors[at])
            found += count - (int(self.ids[self.balls[self.home[at]][0]].min()) in centres)
        return found / int(true[sample].sum())


def build_graph(ids: np.ndarray, vectors: np.ndarray, least: float) -> SmallWorld:
    """A graph whose audit passes. A beam as wide as the shard sees every node it can reach, and ends the search."""
    beam = BEAM
    while True:
        graph = SmallWorld(ids, vectors, least, beam)
        if graph.recall() >= LEAST_RECALL or beam >= len(ids):
            return graph
        beam *= 2


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return _unit(column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1))


def _distinct(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids in ascending order, each once, and their vectors. Of several vectors of an id, the smallest counts."""
    ids, vectors = rows.column("vec_id").to_numpy(), _matrix(rows.column("vector"))
    different, first = np.unique(ids, return_index=True)
    if len(different) < len(ids):
        order = np.lexsort([*vectors.T[::-1], ids])
        first = order[np.unique(ids[order], return_index=True)[1]]
    return different, vectors[first]


def _build(least: float):
    def build(shard: pa.Table) -> pa.Table:
        graph = build_graph(*_distinct(shard), least)
        keys = [shard.column(name)[:1] for name in ("label", "size", "shard")]
        return pa.table([*keys, pa.array([pickle.dumps(graph)], pa.binary())], ["label", "size", "shard", "graph"])

    return build


def _look_up(graphs: pa.Table, block: pa.Table) -> pa.Table:
    ids, found = np.empty(0, "i8"), []
    if len(graphs) and len(block):
        graph = pickle.loads(graphs.column("graph")[0].as_py())
        ids, vectors = _distinct(block)
        own = np.full(len(ids), -1)
        if graphs.column("shard")[0] == graphs.column("block")[0]:
            own = np.searchsorted(graph.ids, ids)
        found = [*map(graph.linked, vectors, own)]
    counts, centres = zip(*found) if found else ((), ())
    return pa.table(
        [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(centres, pa.list_(pa.int64()))],
        ["vec_id", "found", "centres"],
    )


def link_vectors(embeddings: DataFrame, least: float, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal label whose cosine is at least ``least``.

    Returns for each row vec_id, n_links (other vectors linked directly) and
    component_id (the smallest vec_id reachable by links, itself included).
    Rows with a null id, label or vector, with vectors that are empty or zero
    or hold null or non-finite components link with nothing; neither do vectors
    of different lengths. An id is one vector: repeated rows count once, and
    each is returned with the id's result. Of different vectors with one id,
    label and length, the smallest by its components counts. An id under
    several labels links under each of them, and its links add up.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.dropna().where(finite & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("size", F.size("vector"))
    counts = usable.groupBy("label", "size").agg(
        F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards")
    )
    dealt = (
        usable.join(counts, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
    ).select("label", "size", "shards", "shard", "vec_id", "vector")
    # A shard is little data and much work: a fixed number keeps small partitions apart.
    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = dict(usable.dtypes)["label"]
    graphs = (
        dealt.repartition(tasks, "label", "size", "shard")
        .groupBy("label", "size", "shard")
        .applyInArrow(_build(least), f"label {kind}, size int, shard int, graph binary")
        .checkpoint()
    )
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    keys = ["label", "size", "shard", "block"]
    asked = dealt.withColumnRenamed("shard", "block").withColumn("shard", every)
    copies = graphs.join(counts, ["label", "size"]).withColumn("block", every)
    found = (
        copies.select(*keys, "graph")
        .groupBy(*keys)
        .cogroup(asked.select(*keys, "vec_id", "vector").groupBy(*keys))
        .applyInArrow(_look_up, "vec_id bigint, found bigint, centres array<bigint>")
        .groupBy("vec_id")
        .agg(F.sum("found").alias("n_links"), F.flatten(F.collect_list("centres")).alias("centres"))
        .select("vec_id", "n_links", F.array_min("centres").alias("centre"), "centres")
        .checkpoint()
    )
    groups = connected_components(found.select(F.col("centre").alias("a"), F.explode("centres").alias("b")))
    labelled = found.join(groups, F.col("centre") == F.col("node"), "left").select(
        "vec_id", "n_links", F.coalesce("component", "centre").alias("component_id")
    )
    return rows.select("vec_id").join(labelled, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings of each label, linked from a cosine of 0.93; one vector of each is kept."""
    linked = link_vectors(read_input(spark, folder, "embeddings"), least=0.93)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))

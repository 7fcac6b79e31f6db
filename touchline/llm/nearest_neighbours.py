"""Approximate nearest neighbours by largest inner product, with partitions that are learned from the vectors.

A sample's neighbour graph is cut into parts of equal size with few edges between them. A small network then learns
in which parts the neighbours of a vector lie. Every vector is filed under its most probable part, and a query looks
into as many of its most probable parts as the sample needed to reach the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import Scratch

#: Vectors of either side that one comparison holds.
BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: neither NULL nor empty nor zero, and every component a finite number."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.coalesce(fits & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(vectors: np.ndarray, size: int) -> np.ndarray:
    """For each vector the rows of the `size` others with the largest inner product."""
    out = np.empty((len(vectors), size), np.int64)
    for start in range(0, len(vectors), 1024):
        near = vectors[start : start + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        out[start : start + len(near)] = np.argpartition(-near, size - 1, 1)[:, :size]
    return out


def halve(graph: np.ndarray, members: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Cut the members in two halves with few edges between them.

    The start is the order that repeated averaging over neighbours gives. Then pairs change sides as long as that saves edges.
    """
    place = np.full(len(graph), -1)
    place[members] = np.arange(len(members))
    near = place[graph[members]]
    source, target = np.nonzero(near >= 0)[0], near[near >= 0]
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    degree = np.bincount(source, minlength=len(members)) + 1.0
    spread = lambda x: np.bincount(source, x[target], len(members))
    order = np.random.default_rng(len(members)).normal(size=len(members))
    for _ in range(rounds):
        order = (order + spread(order)) / degree
        order -= np.average(order, weights=degree)
        order /= np.abs(order).max() or 1.0
    side = np.zeros(len(members), bool)
    side[np.argsort(order, kind="stable")[len(members) // 2 :]] = True
    for _ in range(rounds):
        across = np.where(side, -1.0, 1.0) * spread(np.where(side, 1.0, -1.0))  # edges to the other side less those to the own
        left, right = (np.flatnonzero(side == s) for s in (False, True))
        left, right = left[np.argsort(-across[left], kind="stable")], right[np.argsort(-across[right], kind="stable")]
        gain = across[left[: len(right)]] + across[right[: len(left)]] > 2
        moved = np.flatnonzero(gain)[: max(1, len(members) // 50)]
        if not len(moved):
            break
        trial = side.copy()
        trial[left[moved]], trial[right[moved]] = True, False
        if (trial[source] != trial[target]).sum() >= (side[source] != side[target]).sum():
            break
        side = trial
    return members[~side], members[side]


class Router:
    """A network with one hidden layer that gives the probability of each part."""

    def __init__(self, vectors: np.ndarray, share: np.ndarray, hidden: int = 128, epochs: int = 40, batch: int = 256):
        """share: for each vector, the share of its neighbours that lie in each part."""
        draw, scale = np.random.default_rng(1), 1 / np.sqrt(np.mean(vectors**2) or 1.0)
        self.weights = [
            draw.normal(size=(vectors.shape[1], hidden)) * scale / np.sqrt(vectors.shape[1]), np.zeros(hidden),
            draw.normal(size=(hidden, share.shape[1])) / np.sqrt(hidden), np.zeros(share.shape[1]),
        ]
        mean, spread = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        rates = [0.003 * scale, 0.003, 0.003, 0.003]
        turn = 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(vectors)), -(-len(vectors) // batch)):
                turn += 1
                x = vectors[rows]
                inner, chance = self._run(x)
                error = (chance - share[rows]) / len(rows)
                back = error @ self.weights[2].T * (inner > 0)
                for i, slope in enumerate((x.T @ back, back.sum(0), inner.T @ error, error.sum(0))):  # Adam
                    mean[i] += 0.1 * (slope - mean[i])
                    spread[i] += 0.001 * (slope**2 - spread[i])
                    self.weights[i] -= rates[i] * (mean[i] / (1 - 0.9**turn)) / (np.sqrt(spread[i] / (1 - 0.999**turn)) + 1e-12)

    def _run(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(vectors @ self.weights[0] + self.weights[1], 0)
        logit = inner @ self.weights[2] + self.weights[3]
        chance = np.exp(logit - logit.max(1, keepdims=True))
        return inner, chance / chance.sum(1, keepdims=True)

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The `count` most probable parts of each vector, the most probable first."""
        return np.argsort(-self._run(vectors)[1], 1, kind="stable")[:, :count]


def learn_parts(sample: np.ndarray, parts: int, recall: float, neighbours: int = 10) -> tuple[Router, int]:
    """A router for `parts` (a power of two) parts, and how many of them a query has to look into.

    A quarter of the sample isn't trained on and tells the latter.
    """
    held = len(sample) // 4
    train, test = sample[held:], sample[:held]
    graph = neighbour_graph(train, neighbours)
    groups = [np.arange(len(train))]
    while len(groups) < parts:
        groups = [half for group in groups for half in halve(graph, group)]
    part = np.empty(len(train), np.int64)
    for i, group in enumerate(groups):
        part[group] = i
    share = np.zeros((len(train), parts))
    np.add.at(share, (np.repeat(np.arange(len(train)), neighbours), part[graph].ravel()), 1 / neighbours)
    share[np.arange(len(train)), part] += 1  # so that a vector is filed where its neighbours expect it
    router = Router(train, share / share.sum(1, keepdims=True))

    filed, ranked = router.parts(train, 1)[:, 0], router.parts(test, parts)
    near = np.argpartition(-(test @ train.T), neighbours - 1, 1)[:, :neighbours]
    turn = (ranked[:, None, :] == filed[near][:, :, None]).argmax(2)  # how many parts come before that of each neighbour
    found = np.bincount(turn.ravel(), minlength=parts).cumsum() / turn.size
    return router, int(np.searchsorted(found, recall)) + 1


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, vectors: np.ndarray, lowest: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, row of the vector, score) of each query's best vectors, ties to the lowest id."""
    near = queries @ vectors.T
    if len(vectors) > count:
        limit = np.partition(near, len(vectors) - count, 1)[:, len(vectors) - count, None]
        own, other = np.nonzero(near >= limit - 1e-9 * np.abs(limit))
    else:
        own, other = (i.ravel() for i in np.indices(near.shape))
    score = np.einsum("ij,ij->i", queries[own], vectors[other])  # the same sum for a pair wherever it is compared
    order = np.lexsort((lowest[other], -score, own))
    own, other, score = own[order], other[order], score[order]
    keep = np.arange(len(own)) - np.searchsorted(own, own) < count
    return own[keep], other[keep], score[keep]


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 8192,
    part_rows: int = 2048,
    most_parts: int = 256,
    recall: float = 0.97,
) -> DataFrame:
    """Each query's `count` nearest vectors: query_id, rank (from 1), id and score, the inner product in double precision.

    Nearest is the largest inner product, ties go to the smaller id. A row isn't its own neighbour: ids of queries and
    vectors are of one kind. The index is fitted on `sample_rows` vectors at most, and holds all of them. `recall` is what
    the number of parts looked into is chosen for. With fewer than 2 * part_rows vectors there is one part, and the result is exact.

    Vectors that are NULL, empty, zero or hold a component that is NULL or not finite take no part, nor do those of another
    length than most of the sample. Repeated rows count as one.

    Equal vectors are searched and compared once: of those that are found, only the count + 1 with the smallest ids can be
    among the nearest.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest-neighbours")
    pick = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    kind = pick(vectors).schema["id"].dataType.simpleString()
    first = Window.partitionBy("vector").orderBy("id")
    base = pick(vectors).distinct().withColumn("turn", F.row_number().over(first)).where(F.col("turn") <= count + 1)
    base = scratch.write(base.groupBy("vector").agg(F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("ids")), "distinct")

    drawn = [row[0] for row in base.select("vector").orderBy(F.xxhash64("vector", F.lit(1))).limit(sample_rows).collect()]
    lengths = [len(v) for v in drawn]
    length = max(set(lengths), key=lengths.count, default=0)
    same_length = F.size("vector") == length
    total = base.where(same_length).count()
    parts = min(most_parts, 1 << max(0, int(np.log2(max(1, total / part_rows)))))
    sample = np.array([v for v in drawn if len(v) == length], np.float64)
    router, probes = learn_parts(sample, parts, recall) if parts > 1 and len(sample) >= 16 * parts else (None, 1)

    def routed(df: DataFrame, looks: int) -> DataFrame:
        if router is None:
            return df.withColumn("part", F.lit(0))

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = router.parts(_matrix(batch["vector"]), looks).astype(np.int32)
                    lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, looks, dtype=np.int32), found.ravel())
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "part"])

        schema = ", ".join(f"{name} {form}" for name, form in df.dtypes)
        return df.mapInArrow(route, f"{schema}, part array<int>").withColumn("part", F.explode("part"))

    asked = pick(queries).where(same_length).distinct()
    seekers = asked.groupBy("vector").agg(F.min("id").alias("query"))
    filed = scratch.write(routed(base.where(same_length).select("node", "vector"), 1), "filed")
    sought = scratch.write(routed(seekers, probes), "sought")

    # A part is compared in blocks of both sides, so no task holds a whole part.
    blocks = filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = blocks.join(sought.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), "part")
    blocks = F.broadcast(blocks)  # a row for each part
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda node, n: F.pmod(F.xxhash64(node), F.col(n)).cast("int")
    left = sought.join(blocks, "part").select("part", dealt("query", "query_blocks").alias("row"), spread("blocks").alias("column"), "query", "vector")
    right = filed.join(blocks, "part").select("part", spread("query_blocks").alias("row"), dealt("node", "blocks").alias("column"), "node", "vector")

    def compare(seeking: pa.Table, known: pa.Table) -> pa.Table:
        schema = pa.schema([("query", seeking.schema.field("query").type), ("node", known.schema.field("node").type), ("score", pa.float64())])
        if not seeking.num_rows or not known.num_rows:
            return schema.empty_table()
        seeking, known = seeking.combine_chunks(), known.combine_chunks()
        queries, rows = _matrix(seeking["vector"].chunk(0)), _matrix(known["vector"].chunk(0))
        lowest = pc.rank(known["node"].chunk(0), "ascending").to_numpy()
        found = [_best(queries[i : i + 256], rows, lowest, count + 1) for i in range(0, len(queries), 256)]
        own = np.concatenate([o + 256 * i for i, (o, _, _) in enumerate(found)])
        other, score = (np.concatenate([f[i] for f in found]) for i in (1, 2))
        return pa.Table.from_arrays([seeking["query"].take(pa.array(own)), known["node"].take(pa.array(other)), pa.array(score)], schema=schema)

    cell = ["part", "row", "column"]
    near = left.groupBy(*cell).cogroup(right.withColumnsRenamed({c: f"for_{c}" for c in cell}).groupBy(*[f"for_{c}" for c in cell]))
    near = near.applyInArrow(compare, f"query {kind}, node {kind}, score double")

    def top(df: DataFrame, key: str, place: str, most: int) -> DataFrame:
        ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), place)))
        return ranked.where(F.col("rank") <= most)

    ids = base.select("node", F.explode("ids").alias("id"))
    near = top(top(near, "query", "node", count + 1).drop("rank").join(ids, "node"), "query", "id", count + 1)
    members = asked.join(seekers, "vector").select("query", F.col("id").alias("query_id"))
    others = members.join(near.select("query", "id", "score"), "query").where("id != query_id")
    return top(others, "query_id", "id", count).select("query_id", "rank", F.col("id").alias(id_col), "score")

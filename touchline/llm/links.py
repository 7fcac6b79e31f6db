"""Finding similar rows among those that share a bucket, and the groups that their links make.

A *node* is the number of a row that stands for all exact copies of its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import Scratch
from .text_batches import free_memory

#: Rows of one block; two blocks are the most that one comparison holds.
BLOCK = 512

#: How many bits tell which keys a table may have: at most 2**17 numbers of 64 bits, whatever the table's size.
KEY_BITS = 23


def with_possible_match(rows: DataFrame, others: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The rows with a column that is false only if no row of `others` has their keys.

    Rows without a match then needn't be shuffled for a join. A bit for each hash of keys is all that is sent to
    the tasks. The more keys there are, the more rows without a match pass for possible ones.
    """
    place = F.shiftrightunsigned(F.xxhash64(*keys), 64 - KEY_BITS)
    number, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    bits = others.groupBy(number.alias("number")).agg(F.bit_or(bit).alias("bits"))
    found = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return rows.withColumn("number", number).join(F.broadcast(bits), "number", "left").withColumn(name, found).drop("number", "bits")


def shared_buckets(rows: DataFrame) -> DataFrame:
    """The (bucket, node) rows of buckets with two nodes or more, each set of nodes once; with n, the bucket's nodes.

    Sizes are summed up before they are shuffled, and a join brings them to the rows, so Spark can split a large bucket.
    """
    sizes = rows.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("mix"), F.min("node").alias("low"), F.max("node").alias("high")
    )
    once = sizes.where("n > 1").groupBy("n", "mix", "low", "high").agg(F.min("bucket").alias("bucket"))
    return rows.join(once.select("bucket", "n"), "bucket")


def in_blocks(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """Deal the nodes of each bucket out to comparisons of two blocks at most: (part, side, node).

    Every two nodes of a bucket meet in exactly one part: those of one block (side) in its own, those
    of two blocks, which only have to be compared with the other side, in the part of the two.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    return (
        members.select("bucket", "node", blocks.alias("blocks"))
        .withColumn("side", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("node", "bucket"), F.col("blocks"))).otherwise(0).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("part"), "side", "node")
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns of each run of rows with one value in the first column."""
    held: list[list] = []
    for batch in batches:
        columns = [column.to_pylist() for column in batch.columns]
        columns = [a + b for a, b in zip(held, columns, strict=True)] if held else columns
        cuts = np.flatnonzero(np.diff(np.array(columns[0], np.int64))) + 1
        start = 0
        for cut in cuts.tolist():
            yield [column[start:cut] for column in columns]
            start = cut
        held = [column[start:] for column in columns]
    if held and held[0]:
        yield held


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end where a value of the column, by which they are sorted, does."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[column]
        if held and held[-1][column][-1] != values[0]:
            yield pa.concat_batches(held)
            held = []
        last = int(np.searchsorted(values.to_numpy(), values[-1].as_py()))
        if last:
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def meetings(parts: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each part's nodes side by side, with their payloads: part, side, node and the payload columns."""
    columns = [c for c in payloads.columns if c != "node"]
    rows = parts.join(payloads, "node").select("part", "side", "node", *columns)
    return rows.repartition("part").sortWithinPartitions("part")


def compare_parts(
    parts: DataFrame, payloads: DataFrame, compare: Callable[[list[list], np.ndarray], Iterator[tuple]], schema: str
) -> DataFrame:
    """Bring each part's nodes together with their payloads and yield what `compare` makes of them.

    `compare` gets the payload columns of one part and which pairs of its rows to compare (a square
    boolean matrix), after the nodes, and yields rows of `schema`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        out: list[tuple] = []
        for _, side, *rest in _groups(batches):
            sides = np.array(side)
            across = sides[:, None] != sides[None, :]
            out += compare(rest, across if across.any() else ~np.eye(len(sides), dtype=bool))
            if len(out) > 20_000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out, strict=True))], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out, strict=True))], names)
        free_memory()

    return meetings(parts, payloads).mapInArrow(run, schema)


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The group numbers of rows once the groups of the rows a and b are joined, pair by pair; the least number stays."""
    while (apart := group[a] != group[b]).any():
        own, other = group[a[apart]], group[b[apart]]
        parent = np.arange(len(group))
        np.minimum.at(parent, np.maximum(own, other), np.minimum(own, other))
        while (above := parent[parent]).tobytes() != parent.tobytes():
            parent = above
        group = parent[group]
    return group


def spanning_links(nodes: list[int], similar: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join exactly what the matrix of similar pairs joins: one for each node but the first of a group."""
    label = np.arange(len(nodes))
    while True:
        near = np.minimum(label, np.where(similar, label[None, :], len(nodes)).min(1))
        if (near == label).all():
            break
        label = near
    return ((nodes[i], nodes[own]) for i, own in enumerate(label.tolist()) if own != i)


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The groups that links (a, b) make: one row per linked node, with root, the least node of its group.

    Alternating stars: each node's larger neighbours are linked to its least one, then its smaller ones.
    Both keep what is connected, and the number of rounds grows with the logarithm of the longest chain.
    Minima are taken before the shuffle, so a node with very many links is no burden.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before, turn = scratch.write(edges, "edges-0"), None, 0
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        both = edges.select(F.explode(F.array(F.struct(F.col("high").alias("u"), F.col("low").alias("v")), F.struct(F.col("low").alias("u"), F.col("high").alias("v")))).alias("e")).select("e.*")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").select(F.explode(F.array(F.struct("high", F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("e"))
        turn += 1
        before, edges = state, scratch.write(small.select("e.*").where("high != low").distinct(), f"edges-{turn}")
        scratch.drop(f"edges-{turn - 1}")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionAll(roots)

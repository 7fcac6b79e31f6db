"""Near-duplicate documents: a Jaccard similarity join on word shingles, by chosen paths."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import Scratch
from .links import compare_parts, components, in_blocks, shared_buckets, spanning_links, with_possible_match
from .text_batches import by_bytes, utf8, whole_text
from .word_hashes import mix, span_hashes, word_hashes

#: Sampled shingles of a set: the least hash in each of so many equal ranges.
SAMPLES = 32
SHINGLE_BITS = 44

#: Nodes by which a large bucket is judged, and how many of their samples name the text that they are near copies of.
DRAWN = 64
CENTRE = 8


def shingle_sets(text: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, in order, and where each text's start.

    A text of fewer words than a shingle has one: all its words.
    """
    hashes, at = word_hashes(text, offsets)
    sizes = np.diff(at)
    counts = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + at[:-1][owner]
    shingles = span_hashes(hashes, starts, np.minimum(starts + words, at[1:][owner])) >> np.uint64(64 - SHINGLE_BITS)
    own = np.unique((owner.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | shingles)
    return own & np.uint64((1 << SHINGLE_BITS) - 1), np.searchsorted(own >> np.uint64(SHINGLE_BITS), np.arange(len(sizes) + 1))


def sampled(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """SAMPLES numbers for each set; two sets agree in each with about their Jaccard similarity as chance.

    Each is the least hash in one range of values; an empty range takes that of the next one that isn't.
    """
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = owner * SAMPLES + (shingles >> np.uint64(SHINGLE_BITS - int(math.log2(SAMPLES)))).astype(np.int64)
    first = np.append(True, place[1:] != place[:-1]) if len(place) else np.zeros(0, bool)
    out = np.zeros((len(at) - 1) * SAMPLES, np.uint64)
    out[place[first]] = mix(shingles[first]) | np.uint64(1)
    out = out.reshape(-1, SAMPLES)
    full, whole = out > 0, out.copy()
    for step in range(1, SAMPLES):
        empty = whole == 0
        if not empty[np.diff(at) > 0].any():
            break
        whole = np.where(empty & np.roll(full, -step, 1), np.roll(out, -step, 1) + np.uint64(2 * step), whole)
    return (whole >> np.uint64(32)).astype(np.uint32).view(np.int32)


def set_keys(shingles: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """Two numbers that are the same for equal sets only; NULL for empty ones."""
    keys = []
    for salt in (1, 2):
        sums = np.append(np.uint64(0), np.cumsum(mix(shingles, salt), dtype=np.uint64))
        keys.append(pa.array((sums[at[1:]] - sums[at[:-1]]).view(np.int64), mask=np.diff(at) == 0))
    return keys


def jaccard(sets: list[bytes]) -> np.ndarray:
    """The Jaccard similarity of every two sets of 32-bit shingles."""
    arrays = [np.frombuffer(own, "<u4") for own in sets]
    sizes = np.array([len(own) for own in arrays], np.float32)
    if len(arrays) == 2:
        common = np.array([[0, 1], [1, 0]], np.float32) * len(np.intersect1d(*arrays, assume_unique=True))
    else:
        column, times = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)[1:]
        row = np.repeat(np.arange(len(arrays)), sizes.astype(np.int64))
        number = np.cumsum(times > 1) - 1  # shingles of one set alone have no part in an intersection
        row, column = row[times[column] > 1], number[column[times[column] > 1]]
        common = np.zeros((len(arrays),) * 2, np.float32)
        for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
            inside = (column >= low) & (column < low + 4096)
            part = np.zeros((len(arrays), 4096), np.float32)
            part[row[inside], column[inside] - low] = 1
            common += part @ part.T
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def _ways(similarity: float) -> int:
    """By how many samples a large bucket is split, so that two sets at the threshold meet again 1.5 times or more in the mean."""
    return min(SAMPLES, math.ceil(1.5 / similarity))


def _survival(similarity: float, splits: int) -> float:
    """The chance that two sets at the threshold still share a bucket after so many splits of one that they share."""
    chance = 1.0
    for _ in range(splits):
        chance = 1 - (1 - similarity * chance) ** _ways(similarity)
    return chance


def _choices(similarity: float, recall: float, seed: int, max_depth: int) -> list[int]:
    """The samples by which the first splits go.

    Each run takes each sample with a chance of 1 / (similarity * SAMPLES), so that two sets at the
    threshold meet once in the mean. Runs are repeated until they should have met with the target recall
    in a bucket that they still share after all later splits.
    """
    draw = random.Random(seed)
    runs = math.ceil(-math.log(1 - recall) / _survival(similarity, max_depth))
    return sorted({i for _ in range(runs) for i in range(SAMPLES) if draw.random() < 1 / (similarity * SAMPLES)} | {0})


def _judged(large: DataFrame) -> DataFrame:
    """For each bucket how often two of its nodes agree in a sample, and its family: buckets around one text have the same.

    About DRAWN nodes of each bucket are looked at. This decides how a bucket is worked on, not which links are found.
    """
    drawn = large.where(F.pmod(F.xxhash64("node"), F.col("n")) < DRAWN).select("bucket", F.posexplode("samples").alias("i", "value"))
    values = drawn.groupBy("bucket", "i", "value").agg(F.count("*").alias("c"))
    share = F.sum(F.col("c") * F.col("c")) / F.pow(F.sum("c"), F.lit(2))
    usual = values.groupBy("bucket", "i").agg(share.alias("share"), F.max(F.struct("c", "value"))["value"].alias("value"))
    centre = F.collect_list(F.when(F.col("i") < CENTRE, F.struct("i", "value")))
    return usual.groupBy("bucket").agg(F.avg("share").alias("share"), F.xxhash64(F.array_sort(centre)).alias("family"))


def _split(
    members: DataFrame, samples: DataFrame, similarity: float, limit: int, scratch: Scratch, depth: int
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Buckets of up to `limit` nodes, and the (bucket, node) rows of the others; None if there are none.

    First those whose nodes are so alike that splits would hardly part them: two of them agree in a sample at
    least `similarity` / 2 of the time. Near copies of one text share many such buckets, so these are put together
    by family, and their nodes needn't be compared once for each. Then those of the rest, after one more split.
    """
    large = members.where(F.col("n") > limit)
    if large.isEmpty():
        return members, None, None
    large = scratch.write(large.join(samples, "node"), f"large-{depth}")
    judged = scratch.write(_judged(large), f"judged-{depth}")
    judged = large.join(judged, "bucket", "left").withColumn("loose", F.coalesce(F.col("share") < similarity / 2, F.lit(False)))
    alike = judged.where("NOT loose").select(F.coalesce("family", "bucket").alias("bucket"), "node")
    ways = _ways(similarity)
    each = SAMPLES // ways  # every bucket takes one sample out of each of `ways` equal ranges
    numbers = [F.lit(way * each) + F.pmod(F.xxhash64("bucket", F.lit(way)), F.lit(each)).cast("int") for way in range(ways)]
    chosen = F.array(*[F.struct(i.alias("i"), F.element_at("samples", i + 1).alias("value")) for i in numbers])
    deeper = judged.where("loose").select("bucket", "node", F.explode(chosen).alias("s"))
    deeper = deeper.select(F.xxhash64("bucket", "s.i", "s.value").alias("bucket"), "node")
    return members.where(F.col("n") <= limit), alike, deeper


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.8,
    words: int = 5,
    recall: float = 0.999,
    limit: int = 1024,
    max_depth: int = 8,
    seed: int = 7,
    scratch: Scratch | None = None,
) -> DataFrame:
    """One row per document: its id, class_id, n_links and n_linked_texts.

    Two documents are linked if the Jaccard similarity of their sets of `words`-word shingles is at
    least `similarity`. A class is what links join; class_id is the least id in it. n_links counts the
    other documents that a document is linked with, n_linked_texts the different sets among them.

    Documents with one set are taken together first. The others are split by sampled shingles that they
    share, large buckets again and again, each by several samples; small buckets are compared whole, with
    exact similarities.
    Runs with other samples are repeated until two sets at the threshold meet with chance `recall`; the
    links counted at the end are those of every two sets of a class. No bucket or class is cut short:
    what is too large for one task is dealt out in blocks.

    Words are compared without regard to ASCII case. A text without words (or NULL) has no links and its
    own id as class. Repeated rows are copies of each other; a NULL id gets the class that its text has.

    The result is read from tables in `scratch`, a new one if none is given.
    """
    scratch = scratch or Scratch(docs.sparkSession, "similar-documents")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 1 << 21):
            shingles, at = shingle_sets(*utf8(batch["text"]), words)
            samples = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * SAMPLES, pa.array(sampled(shingles, at).ravel()))
            columns = [batch["row"], batch["id"], batch["text_hash"], *set_keys(shingles, at), samples]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "text_hash", "key", "key2", "samples"])

    def read_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 1 << 21):
            shingles, at = shingle_sets(*utf8(batch["text"]), words)
            short = (shingles >> np.uint64(SHINGLE_BITS - 32)).astype("<u4")
            own = pa.array([short[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays([*set_keys(shingles, at), own], ["key", "key2", "shingles"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sets = scratch.write(rows.mapInArrow(read_sets, f"row long, id {kind}, text_hash long, key long, key2 long, samples array<int>"), "sets")
    one = [F.min("row").alias("node"), F.min("id").alias("first"), F.count("*").alias("copies"), F.min("text_hash").alias("text_hash"), F.first("samples").alias("samples")]
    texts = scratch.write(sets.where("key is not null").groupBy("key", "key2").agg(*one), "texts")
    samples = texts.select("node", "samples")
    first = F.array(*[F.struct(F.lit(i).alias("i"), F.element_at("samples", i + 1).alias("value")) for i in _choices(similarity, recall, seed, max_depth)])
    split = samples.select("node", F.explode(first).alias("s")).select(F.xxhash64("s.i", "s.value").alias("bucket"), "node")
    done: list[DataFrame] = []
    families: list[DataFrame] = []
    while split is not None:
        depth = len(done)
        members = scratch.write(shared_buckets(split), f"buckets-{depth}")
        ready, alike, split = _split(members, samples, similarity, limit, scratch, depth) if depth < max_depth else (members, None, None)
        done.append(ready)
        families += [alike] if alike else []
    if families:
        done.append(shared_buckets(scratch.write(reduce(DataFrame.unionAll, families).distinct(), "families")))
    buckets = scratch.write(reduce(DataFrame.unionByName, done), "buckets")

    # Most sets are compared with none, so shingles are kept only of those that are, read from their texts again.
    met = texts.select("node", "copies", "key", "key2", "text_hash").join(buckets.select("node").distinct(), "node", "left_semi")
    met = scratch.write(met, "met")
    again = with_possible_match(docs.select(whole_text(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text")), met, ["text_hash"], "possible")
    again = again.where("possible").select("text").mapInArrow(read_shingles, "key long, key2 long, shingles binary")
    again = again.groupBy("key", "key2").agg(F.first("shingles").alias("shingles"))
    compared = scratch.write(again.join(met, ["key", "key2"]).select("node", "shingles", "copies"), "compared")

    def link(columns: list[list], pairs: np.ndarray) -> Iterator[tuple]:
        return spanning_links(columns[0], (jaccard(columns[1]) >= similarity) & pairs)

    links = compare_parts(in_blocks(buckets), compared.select("node", "shingles"), link, "a long, b long")
    groups = components(links, scratch)

    def count(columns: list[list], pairs: np.ndarray) -> Iterator[tuple]:
        similar = (jaccard(columns[1]) >= similarity) & pairs
        return zip(columns[0], similar.sum(1).tolist(), (similar @ np.array(columns[2])).tolist(), strict=True)

    sizes = groups.groupBy("root").agg(F.count("*").alias("n"))
    members = groups.join(sizes, "root").select(F.col("root").alias("bucket"), "node", "n")
    counts = compare_parts(in_blocks(members), compared, count, "node long, texts long, docs long")
    counts = counts.groupBy("node").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))

    known = texts.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = known.groupBy("root").agg(F.min("first").alias("class_id"))
    known = known.join(least, "root").join(counts, "node", "left")
    known = known.select(
        "key",
        "key2",
        "class_id",
        (F.coalesce("docs", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_linked_texts"),
    )
    return (
        sets.select("id", "key", "key2")
        .join(known, ["key", "key2"], "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("n_linked_texts", F.lit(0)).alias("n_linked_texts"),
        )
    )


def one_of_each_class(docs: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The first document of each class that `similar_documents` finds, with all its columns.

    The documents are written once with a number each, so that rows with one id stay apart. The numbers of those
    that go are written too: they are few as a rule, so they can be sent to the documents, and all other tables are removed.
    """
    scratch = Scratch(docs.sparkSession, "one-of-each-class")
    numbered = scratch.write(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    classes = similar_documents(numbered.select("row", F.col("doc")[text_col].alias("text")), "row", "text", scratch=scratch, **limits)
    others = scratch.write(classes.where("row != class_id").select("row"), "others")
    for name in scratch.names - {"numbered", "others"}:
        scratch.drop(name)
    return numbered.join(others, "row", "left_anti").select("doc.*")

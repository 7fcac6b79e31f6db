"""Fuzzy line deduplication: lines that differ in a few words, numbers or marks occur once in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import Scratch
from .edit_distance import PAIRS, WORD, edit_distance, edit_distances
from .links import components, in_blocks, join_groups, meetings, shared_buckets, whole_groups, with_possible_match
from .text_batches import by_bytes, free_memory, utf8, whole_text
from .word_hashes import mix, span_hashes, word_hashes

#: What a byte counts as in a normalised line: digits are alike, ASCII marks are spaces. (Case is ignored later.)
NORMAL = np.arange(256, dtype=np.uint8)
NORMAL[list(range(48, 58))] = 48
NORMAL[[i for i in range(32, 127) if not chr(i).isalnum()]] = 32

#: How many buckets a line lies in by pairs of its words (runs of three if it has about LONG words or more) and by runs of four.
BY_PAIR, BY_RUN = 8, 4
BANDS = BY_PAIR + BY_RUN
LONG = 64

#: The largest bucket whose lines are compared by their prints before their words are fetched.
PRINTS = 8192

#: About how many lines the buckets of one part have in all.
PART = 1 << 18


def unspaced(text: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces between words start and end: Han, kana, Thai, Lao, Burmese and Khmer."""
    at = np.flatnonzero(text >= 0xE0)
    byte, second = text[at], text[np.minimum(at + 1, len(text) - 1)]
    three = (byte >= 0xE3) & (byte <= 0xE9)
    three |= (byte == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    three |= (byte == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second == 0x9E) | (second == 0x9F))
    starts, wide = at[three], at[(byte == 0xF0) & (second >= 0xA0) & (second <= 0xB3)]
    return np.minimum(np.concatenate([starts, starts + 3, wide, wide + 4]), len(text))


def line_words(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`word_hashes` of normalised lines; each character of a script without spaces is a word."""
    normal = np.frombuffer(text.tobytes().translate(NORMAL.tobytes()), np.uint8)
    return word_hashes(normal, offsets, unspaced(text))


def parities(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """64 bits for each run of words (none of them empty): is the number of its words with this hash odd? An edit changes two at most.

    The hash is of other bits than the 16 by which words are compared, so it tells apart most words that are equal in those.
    """
    return np.bitwise_xor.reduceat(np.uint64(1) << (words & np.uint64(63)), at[:-1]).view(np.int64)


def marks(words: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """BANDS numbers for each line of two words or more. Each stands for a part of it, drawn so that like lines draw alike.

    The chance of a word pair falls with the count of its rarer word, so few lines meet by a common phrase.
    Where one rare word stands in a line that is common otherwise, it takes most of these draws. So runs of four
    words are drawn with even chances too; these bring together only lines of about one length.
    Long lines have so many pairs that unlike ones often share one, and enough runs of three that like ones do. From LONG
    words on, these are drawn instead, with chances that fall more slowly; each band starts a little later, so that
    no length parts like lines in all.
    """
    common = counts[words >> np.uint64(48)]
    common = 1.0 + np.minimum(common, np.append(common[1:], 0))
    pairs = mix(words) + np.append(words[1:], np.uint64(0))
    runs = mix(pairs) + np.append(pairs[2:], np.zeros(min(2, len(pairs)), np.uint64))
    threes = mix(pairs) + np.append(words[2:], np.zeros(min(2, len(words)), np.uint64))
    sizes = np.diff(at)
    length = np.repeat(sizes, sizes)
    place = np.arange(len(words)) - np.repeat(at[:-1], sizes)
    last, late = at[1:] - 1, (place > 0) & (place + 4 > length)
    out = np.empty((len(sizes), BANDS), np.int32)
    for band in range(BANDS):
        by_pair = band < BY_PAIR
        short = length < LONG + 4 * band
        parts = np.where(short, pairs, threes) if by_pair else runs
        drawn = -np.log(((mix(parts, band) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        if by_pair:
            drawn *= np.where(short, common, np.sqrt(common))
        drawn[last if by_pair else late] = np.inf  # what would reach into the next line
        if by_pair:
            drawn[last[sizes >= LONG + 4 * band] - 1] = np.inf
        least = np.minimum.reduceat(drawn, at[:-1]).view(np.uint64)
        if not by_pair:
            least = least + np.floor(np.log(sizes) / np.log(1.5) + band / BY_RUN).astype(np.uint64)
        out[:, band] = (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of each values[cuts[i] : cuts[i + 1]]."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in by_bytes(batches, "text", 1 << 19):
        words, _ = line_words(*utf8(batch["text"]))
        counts += np.bincount((words >> np.uint64(48)).astype(np.int64), minlength=1 << 16)
    code = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(counts[code])], ["code", "n"])


def word_counts(rows: DataFrame) -> np.ndarray:
    """How often words occur in all texts, by the first 16 bits of their hashes."""
    found = rows.select("text").mapInArrow(_count_words, "code long, n long")
    table = found.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << 16)
    counts[table["code"].to_numpy()] = table["n"].to_numpy()
    return counts


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """The lines of some texts at a time: id, line, key and key2, then the hashes of their words and where each line's start."""
    for batch in by_bytes(batches, "text", 1 << 19):
        text, offsets = utf8(batch["text"])
        ends = np.flatnonzero(text == 10) + 1
        starts = np.sort(np.concatenate([offsets[:-1], ends]))  # a text has a line more than line ends
        n_lines = np.diff(np.searchsorted(ends - 1, offsets)) + 1
        owner = np.repeat(np.arange(batch.num_rows), n_lines)
        number = np.arange(len(starts)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
        hashes, at = line_words(text, np.append(starts, len(text)))
        keys = [pa.array(span_hashes(values, at[:-1], at[1:]).view(np.int64)) for values in (hashes, mix(hashes, 1))]
        yield [batch["id"].take(pa.array(owner)), pa.array(number.astype(np.int32)), *keys], hashes, at


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with words, and these as 16-bit codes."""
    for places, hashes, at in _lines(batches):
        words = packed((hashes >> np.uint64(48)).astype("<u2"), at)
        yield pa.RecordBatch.from_arrays([*places, words], ["id", "line", "key", "key2", "words"]).filter(pa.array(np.diff(at) > 0))


def _read_lines(min_words: int, counts: np.ndarray):
    """Each line with words, and what finds its like if it has `min_words` or more."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, hashes, at in _lines(batches):
            sizes = np.diff(at)
            for wanted, fuzzy in ((sizes >= min_words, True), ((sizes > 0) & (sizes < min_words), False)):
                n = int(wanted.sum())
                if not n:
                    continue
                columns = [column.filter(pa.array(wanted)) for column in places]
                if fuzzy:
                    own, cuts = hashes[np.repeat(wanted, sizes)], np.append(0, np.cumsum(sizes[wanted]))
                    drawn = packed(marks(own, cuts, counts).ravel(), np.arange(n + 1) * BANDS)
                    columns += [pa.array(sizes[wanted].astype(np.int32)), pa.array(parities(own, cuts)), drawn]
                else:
                    columns += [pa.nulls(n, kind) for kind in (pa.int32(), pa.int64(), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "line", "key", "key2", "size", "print", "marks"])

    return read


def _in_parts(slices: int):
    """Deal the lines out to the buckets of their marks: a row for each part, a slice of one band's marks, with all its lines.

    Nodes are numbered one after another, so those of a row have their high bits in common, and each takes two bytes.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while some := list(islice(batches, 8)):
            rows = pa.concat_batches(some)
            if not rows.num_rows:
                continue
            drawn = utf8(rows["marks"])[0].view("<u4")
            part = np.tile(np.arange(BANDS) * slices, len(drawn) // BANDS) + (drawn * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            part, node = part[order], rows["node"].to_numpy()[order // BANDS]
            high = node >> 16
            first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (high[1:] != high[:-1])))
            cuts = np.append(first, len(part))
            own = [packed(rows[name].to_numpy()[order // BANDS], cuts) for name in ("print", "size")]
            columns = [pa.array(part[first]), pa.array(high[first]), packed(drawn[order], cuts), packed((node & 0xFFFF).astype("<u2"), cuts), *own]
            yield pa.RecordBatch.from_arrays(columns, ["part", "high", "marks", "nodes", "prints", "sizes"])

    return deal


def _near_prints(slices: int, similarity: float, most: int = 4 * PART):
    """Split buckets, whose parts come together, into groups that hold every two lines that can be similar by print and size.

    Buckets over PRINTS lines stay whole. If a part has more than `most` lines, such buckets are passed on as they
    come, so a task never holds a large one.
    """

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = [np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64, np.int32)], np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                drawn, offsets = utf8(batch["marks"])
                part, high = (np.repeat(batch[name].to_numpy(), np.diff(offsets) // 4) for name in ("part", "high"))
                bucket = (part // slices << 32) + drawn.view("<u4")
                low, *own = (utf8(batch[name])[0].view(kind) for name, kind in (("nodes", "<u2"), ("prints", "<i8"), ("sizes", "<i4")))
                held = [np.concatenate(pair) for pair in zip(held, [part, bucket, high << 16 | low, *own], strict=True)]
            part, bucket, node = held[:3]
            if len(bucket) > most:
                values, n = np.unique(bucket, return_counts=True)
                large = np.union1d(large, values[n > PRINTS])
            if len(large) and (passed := np.isin(bucket, large)).any():
                yield pa.RecordBatch.from_arrays([pa.array(bucket[passed]), pa.array(node[passed])], ["bucket", "node"])
                held = [column[~passed] for column in held]
            stop = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if stop:
                yield pa.RecordBatch.from_arrays([*map(pa.array, _near_groups(*(column[:stop] for column in held[1:]), similarity))], ["bucket", "node"])
                held = [column[stop:] for column in held]
        free_memory()

    return near


def _near_groups(bucket: np.ndarray, node: np.ndarray, prints: np.ndarray, sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The groups of whole buckets, as new buckets and their nodes; lines in a group of their own go.

    Lines are compared with the next one, the one after that and so on, all buckets at once.
    """
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    same = bucket[1:] == bucket[:-1]
    shared = np.append(same, False) | np.append(False, same)
    bucket, order = bucket[shared], order[shared]
    if not len(bucket):
        return bucket, bucket
    node, prints, sizes = node[order], prints[order], sizes[order]
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    size = np.diff(np.append(first, len(bucket)))
    last, whole = np.repeat(first + size - 1, size), np.repeat(size > PRINTS, size)
    group, open_rows = np.arange(len(bucket)), np.flatnonzero(~whole)
    for step in range(1, PRINTS):
        open_rows = open_rows[open_rows + step <= last[open_rows]]
        if not len(open_rows):
            break
        i = open_rows[group[open_rows] != group[open_rows + step]]
        i = i[_possible(prints[i], prints[i + step], sizes[i], sizes[i + step], similarity)]
        if len(i):
            group = join_groups(group, i, i + step)
    keep = whole | (np.bincount(group, minlength=len(group))[group] > 1)
    own = np.where(whole, bucket, mix(bucket.view(np.uint64) + mix(node[group].view(np.uint64))).view(np.int64))
    return own[keep], node[keep]


def _possible(print_a: np.ndarray, print_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines can be similar by their prints and sizes. Similar ones always can."""
    most = (1 - similarity) * np.maximum(size_a, size_b) + 1e-9
    longer = np.abs(size_a - size_b)  # words put in or left out, which change one count each
    return (longer <= most) & (np.bitwise_count((print_a ^ print_b).view(np.uint64)) + longer <= 2 * most)


def _bags(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many words of each line have each last byte, up to 255. An edit changes two counts by one at most."""
    out = np.empty((len(sizes), 256), np.uint8)
    ends = np.cumsum(sizes)
    for low in range(0, len(sizes), PAIRS):
        own = sizes[low : low + PAIRS]
        place = np.repeat(np.arange(len(own)) * 256, own) + (words[ends[low] - sizes[low] : ends[low + len(own) - 1]] & 255)
        out[low : low + PAIRS] = np.minimum(np.bincount(place, minlength=len(own) * 256), 255).reshape(-1, 256)
    return out


def _one_gap(a: np.ndarray, b: np.ndarray) -> int:
    """The edits that make one line the other if words are put in or left out in one place only: the edit distance or more."""
    n = min(len(a), len(b))
    front, back = a[:n] != b[:n], a[len(a) - n :] != b[len(b) - n :]
    before, after = np.append(0, np.cumsum(front)), np.append(0, np.cumsum(back))
    return abs(len(a) - len(b)) + int((before - after).min() + after[-1])


def _within(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, bags: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the lines a and b of each pair are similar."""
    most = (1 - similarity) * np.maximum(sizes[a], sizes[b]) + 1e-9
    room = 2 * most - np.abs(sizes[a] - sizes[b])  # words put in or left out change one count each
    out = np.zeros(len(a), bool)
    for low in range(0, len(a), PAIRS):
        own, other = bags[a[low : low + PAIRS]], bags[b[low : low + PAIRS]]
        out[low : low + PAIRS] = (np.maximum(own, other) - np.minimum(own, other)).sum(1, dtype=np.int32) <= room[low : low + PAIRS]
    short = out & (np.minimum(sizes[a], sizes[b]) <= WORD)
    long = np.flatnonzero(out & ~short)
    out[short] = edit_distances(words, starts, sizes, a[short], b[short]) <= most[short]
    for i in long.tolist():
        own, other = (words[starts[k] : starts[k] + sizes[k]] for k in (a[i], b[i]))
        out[i] = _one_gap(own, other) <= most[i] or edit_distance(own.tolist(), other.tolist()) <= most[i]
    return out


def _similar_lines(similarity: float):
    """Links between the similar lines of each part, enough to join what is similar.

    Rows are compared with the next one, the one after that and so on, all parts of a batch at once.
    Lines that are linked already, if only through others, aren't compared again.
    """

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "part"):
            part, side, node, prints = (batch[name].to_numpy() for name in ("part", "side", "node", "print"))
            text, offsets = utf8(batch["words"])
            words, starts, sizes = text.view("<u2"), offsets[:-1] // 2, np.diff(offsets) // 2
            bags = _bags(words, sizes)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            rows = np.diff(np.append(first, len(part)))
            one_side = np.repeat(np.minimum.reduceat(side, first) == np.maximum.reduceat(side, first), rows)
            group = open_rows = np.arange(len(part))
            last = np.repeat(first + rows - 1, rows)
            for step in range(1, int(rows.max())):
                open_rows = open_rows[open_rows + step <= last[open_rows]]
                a = open_rows[group[open_rows] != group[open_rows + step]]
                a = a[one_side[a] | (side[a] != side[a + step])]
                a = a[_possible(prints[a], prints[a + step], sizes[a], sizes[a + step], similarity)]
                a = a[_within(words, starts, sizes, bags, a, a + step, similarity)]
                if len(a):
                    group = join_groups(group, a, a + step)
                    yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[a + step])], ["a", "b"])
        free_memory()

    return similar


def repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """The lines to remove: one row per document that has any, with `text_hash` and `lines`, their numbers from 0.

    Lines are compared as words without case and ASCII marks, digits being alike; in scripts without spaces
    each character is a word. Of each group of equal and similar lines, the first of the document with the
    least id stays. Two lines are similar if the edit distance of their words is at most 1 - `similarity` of
    the longer one's. Those that draw one of BANDS parts alike are verified, in groups of any size; of
    lines that just reach the similarity, over nine in ten do.

    Lines of fewer than `min_words` words are compared for equality only. Lines without words stay, as do all
    lines of documents without id or text. Rows equal in id and text count as one document: a line that stays
    in one stays in both.
    """
    scratch = Scratch(docs.sparkSession, "repeated-lines")
    known = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    rows = known.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("id"), whole_text(text_col).alias("text"))
    kind, place = f"id {rows.schema['id'].dataType.simpleString()}, line int, key long, key2 long", F.struct("id", "line")
    lines = rows.mapInArrow(_read_lines(max(min_words, 2), word_counts(rows)), f"{kind}, size int, print long, marks binary")
    drawn = [F.first(c).alias(c) for c in ("size", "print", "marks")]
    texts = lines.groupBy("key", "key2").agg(F.min(place).alias("first"), F.max(place).alias("last"), *drawn)
    texts = scratch.write(texts.withColumn("node", F.monotonically_increasing_id()), "texts")

    drawn = texts.where("marks is not null").select("node", "print", "size", "marks")
    slices = texts.count() // PART + 1
    parts = drawn.mapInArrow(_in_parts(slices), "part long, high long, marks binary, nodes binary, prints binary, sizes binary")
    parts = parts.repartition("part").sortWithinPartitions("part")
    near = scratch.write(parts.mapInArrow(_near_prints(slices, similarity), "bucket long, node long"), "near")
    buckets = scratch.write(shared_buckets(near), "buckets")
    scratch.drop("near")

    # Most lines are like no other, so only of the rest are words and all places kept, read from the documents again.
    met = with_possible_match(texts.drop("size", "marks"), buckets, ["node"], "possible").where("possible OR first != last").drop("possible")
    met = scratch.write(met, "met")
    scratch.drop("texts")
    lines = with_possible_match(rows.mapInArrow(_read_words, f"{kind}, words binary"), met, ["key", "key2"], "possible").where("possible")
    lines = scratch.write(lines.drop("possible"), "lines")
    nodes = lines.join(met, ["key", "key2"]).where(place == F.col("first")).select("node", "print", "words").dropDuplicates(["node"])

    linked = meetings(in_blocks(buckets), nodes).mapInArrow(_similar_lines(similarity), "a long, b long")
    groups = components(linked, scratch)
    scratch.drop("buckets")
    known = met.join(groups, "node", "left").where("root IS NOT NULL OR first != last").withColumn("root", F.coalesce("root", "node"))
    stays = known.groupBy("root").agg(F.min("first").alias("stays"), F.max("last").alias("last")).where("stays != last")
    repeats = known.join(stays.select("root", "stays"), "root").select("key", "key2", "stays")
    removed = lines.select("id", "line", "key", "key2").join(repeats, ["key", "key2"]).where(place != F.col("stays"))
    removed = removed.groupBy("id").agg(F.collect_set("line").alias("lines")).select(F.col("id.id").alias(id_col), "id.text_hash", "lines")
    removed = scratch.write(removed, "removed")
    scratch.drop("lines")
    scratch.drop("met")
    return removed


def _rest(text: str, numbers: np.ndarray) -> str:
    out = set(numbers.tolist())
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in out)


def without_lines(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """The documents with the lines that `repeated_lines` found taken out of their texts; other columns as they are.

    A document that loses all its lines has an empty text. `count_col` adds how many lines each has lost.
    Documents that surely lose none stay where they are; only the others are joined with their lines.
    """

    @F.pandas_udf("string")
    def rest(text: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([t if own is None else _rest(t, own) for t, own in zip(text, lines, strict=True)], dtype=object)

    own = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    lines = removed.select(F.col(id_col).alias("id"), "text_hash", "lines")
    own = with_possible_match(own, lines, ["id", "text_hash"], "possible")
    same = own.where("NOT possible").select("doc", F.lit(None).cast(lines.schema["lines"].dataType).alias("lines"))
    joined = own.where("possible").join(lines, ["id", "text_hash"], "left").select("doc", "lines").unionAll(same)
    old, changed = F.col("doc")[text_col], F.col("lines").isNotNull()
    text = F.when(changed, rest(F.when(changed, old), "lines")).otherwise(old)
    lost = [F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias(count_col)] if count_col else []
    return joined.select(*[text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns], *lost)

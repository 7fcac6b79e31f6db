"""How the tokens of two tokenizers line up over a corpus, for carrying knowledge from one vocabulary to the other.

Both cut the same bytes. Where tokens of both end at the same byte, the text falls into groups. Within a group, a token
of one is linked with each token of the other that it shares bytes with.
"""

from __future__ import annotations

import json
import re
import secrets
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import Scratch
from .pieces import SPACE_MARK
from .text_batches import by_bytes, tokenizer_file, whole_text

#: How byte-level pre-tokenizers cut a text: contractions, words, numbers, signs, white space.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: Longer runs of white space overflow the faster library's stack.
LONG_SPACE = re.compile(r"\s{20000}")

#: Ends that start their search from the place of the same earlier one.
STRIDE = 16


class ByteTokens:
    """Byte-level tokens of a tokenizers JSON file whose ids are in the order of its merges."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["id"] for token in spec["added_tokens"]}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the others follow from 256 on
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.library = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.path = path
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    @cached_property
    def plain(self):
        """The tokenizers library's version. It is slower and takes more room, so it is only loaded for texts that need it."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True  # special tokens written out in a text are text
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) >= 20000 and LONG_SPACE.search(text):
            return self.plain.encode(" " + text, add_special_tokens=False).ids
        return self.library.encode_ordinary(" " + text)


class PieceTokens:
    """Pieces of a SentencePiece model that puts a space in front of the text."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        one = lambda i: bytes([int(self.library.id_to_piece(i)[1:-1], 16)]) if self.library.is_byte(i) else self.library.id_to_piece(i).replace(SPACE_MARK, " ").encode()
        self.tokens = [one(i) for i in range(self.library.get_piece_size())]

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text)


@cache
def _tokens(path: str) -> ByteTokens | PieceTokens:
    return (ByteTokens if path.endswith(".json") else PieceTokens)(path)


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of `short` the place of the first value of `long` that isn't below it.

    Both ascend, and the last value of `long` is as high as any. Every value starts from the place of one before it,
    goes ahead in steps that double until it is passed, and then halves the last step. All do so side by side.
    """
    low = np.repeat(np.searchsorted(long, short[::STRIDE]), STRIDE)[: len(short)]
    high, ahead, step = low.copy(), np.flatnonzero(long[low] < short), 1
    while len(ahead):
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, len(long) - 1)
        ahead, step = ahead[long[high[ahead]] < short[ahead]], step * 2
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        below = long[middle] < short[left]
        low[left], high[left] = np.where(below, middle + 1, low[left]), np.where(below, high[left], middle)
        left = left[low[left] < high[left]]
    return high


class Alignment:
    """Groups and links of the tokens of two tokenizers over the same bytes, from the places where the tokens end."""

    def __init__(self, ends_a: np.ndarray, ends_b: np.ndarray):
        a_drives = len(ends_a) <= len(ends_b)
        short, long = (ends_a, ends_b) if a_drives else (ends_b, ends_a)
        last = gallop(short, long)
        common = long[last] == short
        first = np.zeros_like(last)
        first[1:] = last[:-1] + common[:-1]
        width = last - first + 1
        own = np.repeat(np.arange(len(short)), width)
        other = np.arange(len(own)) - np.repeat(np.cumsum(width) - width, width) + first[own]
        #: Tokens at the end of each group, and the two tokens of each link.
        self.group_a, self.group_b = (np.flatnonzero(common), last[common]) if a_drives else (last[common], np.flatnonzero(common))
        self.link_a, self.link_b = (own, other) if a_drives else (other, own)


@cache
def _decimals(size: int) -> list[str]:
    """Each number below `size` with a comma, a bar and a semicolon after it."""
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def group_texts(a: np.ndarray, b: np.ndarray, found: Alignment, ends_a: np.ndarray, ends_b: np.ndarray) -> list[str]:
    """For each text its groups, as in 5,17|8;9|3,4. ends_: the number of tokens up to the end of each text."""
    codes = np.empty(len(a) + len(b), np.int64)
    upto_a, upto_b = found.group_a + 1, found.group_b + 1
    sizes_a, sizes_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
    place_a = np.arange(len(a)) + np.repeat(upto_b - sizes_b, sizes_a)
    place_b = np.arange(len(b)) + np.repeat(upto_a, sizes_b)
    codes[place_a], codes[place_b] = a * 3, b * 3
    codes[place_a[found.group_a]] += 1
    codes[place_b[found.group_b]] += 2
    words, ends = _decimals(1 << int(max(a.max(initial=0), b.max(initial=0)) + 1).bit_length()), (ends_a + ends_b).tolist()
    return ["".join(map(words.__getitem__, codes[start:end].tolist()))[:-1] for start, end in zip([0, *ends[:-1]], ends, strict=True)]


#: Rows of both kinds: a document with its links by their number in the chunk's list of pairs, or that list.
ENCODED = (
    "chunk long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<int>, times array<int>, "
    "pairs array<long>, totals array<int>"
)


def _aligned(texts: list[str], a: ByteTokens | PieceTokens, b: ByteTokens | PieceTokens) -> dict[str, list]:
    """The columns of ENCODED but the first: a row for each text, then one with all their pairs."""
    sides, ends, known = ([], []), ([], []), np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        ids = [side.encode(text) for side in (a, b)] if text else [[], []]
        whole = b" " + text.encode()
        if text and all(b"".join(map(side.tokens.__getitem__, own)) == whole for side, own in zip((a, b), ids, strict=True)):
            known[i] = True
        else:
            ids = [[], []]
        for side, own in zip(sides, ids, strict=True):
            side.append(np.array(own, np.int64))
    counts = [np.array([len(own) for own in side]) for side in sides]
    ids = [np.concatenate(side) for side in sides]
    ends = [np.cumsum(np.array([len(t) for t in tokens.tokens])[own]) for tokens, own in zip((a, b), ids, strict=True)]
    upto = [np.cumsum(count) for count in counts]
    found = Alignment(*ends)
    pairs = ids[0][found.link_a] << 32 | ids[1][found.link_b]
    link_ends = np.searchsorted(found.link_a, upto[0])
    groups = np.diff(np.searchsorted(found.group_a, upto[0]), prepend=0)
    own = [np.unique(part, return_counts=True) for part in np.split(pairs, link_ends[:-1])]
    every, place = np.unique(np.concatenate([p for p, _ in own]), return_inverse=True)
    totals = np.bincount(place, np.concatenate([n for _, n in own]), len(every)).astype(np.int64)
    cuts = np.cumsum([len(p) for p, _ in own])[:-1]
    return {
        "n_a": [*counts[0].tolist(), None],
        "n_b": [*counts[1].tolist(), None],
        "n_groups": [*groups.tolist(), None],
        "n_links": [*np.diff(link_ends, prepend=0).tolist(), None],
        "groups": [*group_texts(*ids, found, *upto), None],
        "links": [*np.split(place.astype(np.int32), cuts), None],
        "times": [*[n.astype(np.int32) for _, n in own], None],
        "pairs": [None] * len(texts) + [every],
        "totals": [None] * len(texts) + [totals.astype(np.int32)],
    }


def align_tokens(
    docs: DataFrame,
    tokenizer_a: str,
    tokenizer_b: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    chunk_bytes: int = 1 << 21,
) -> DataFrame:
    """One row per document: its id, n_a, n_b, n_groups, n_links, groups, n_best and count_sum.

    A tokenizer is a byte-level tokenizers JSON file or a SentencePiece model: a path, or a name in the folder that
    TOKENIZER_DIR names. Both see the text with a space in front, and special tokens written out in it as text.
    `groups` lists the ids of each group, as in 5,17|8;9|3,4; it takes more room than the text, so keep_groups may turn
    it into something smaller, such as a digest, before it is stored. The count of two linked ids is that of their links in the
    whole corpus. count_sum adds up the counts of a document's links, and n_best is the number of links whose count is
    the highest that their id of tokenizer_b has.

    A text that is NULL or empty, or that one of the tokenizers doesn't give back byte by byte, has no tokens: zeros and
    no groups. Repeated rows and NULL ids give a row each.

    Texts are encoded once, in chunks. Each chunk has a list of the different pairs in it, so what meets in the corpus-wide
    count are these lists, not the links of every document.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokens(tokenizer_file(tokenizer_a)), _tokens(tokenizer_file(tokenizer_b))
        kinds = {"groups": pa.string(), **dict.fromkeys(("links", "times", "totals"), pa.list_(pa.int32())), "pairs": pa.list_(pa.int64())}
        for batch in by_bytes(batches, "text", chunk_bytes):
            columns = {name: pa.array(values, kinds.get(name, pa.int64())) for name, values in _aligned(batch["text"].to_pylist(), a, b).items()}
            chunk = pa.array(np.full(batch.num_rows + 1, secrets.randbits(63)))
            ids = pa.concat_arrays([batch["id"], pa.nulls(1, batch["id"].type)])
            yield pa.RecordBatch.from_arrays([ids, chunk, *columns.values()], ["id", "chunk", *columns])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"id {kind}, {ENCODED}").withColumn("groups", keep_groups(F.col("groups")))
    encoded = Scratch(docs.sparkSession, "token-alignment").write(encoded, "encoded")

    entries = encoded.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "totals")).alias("link", "entry"))
    entries = entries.select("chunk", "link", F.col("entry.pairs").alias("pair"), F.col("entry.totals").alias("total"))
    counts = entries.groupBy("pair").agg(F.sum("total").alias("count")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    best = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(best, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("is_best"))
    answers = entries.join(counts, "pair").select(F.col("chunk").alias("for_chunk"), "link", "count", "is_best")

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups"]

    def score(chunk: pa.Table, known: pa.Table) -> pa.Table:
        size = known.num_rows
        count, is_best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        link = known["link"].to_numpy()
        count[link], is_best[link] = known["count"].to_numpy(), known["is_best"].to_numpy()
        sums: list[list[int]] = [[], []]
        for part in chunk.select(["links", "times"]).to_batches():
            links, times = (column.flatten().to_numpy() for column in part.columns)
            ends = np.cumsum([0, *part["links"].value_lengths().to_numpy().tolist()])
            for out, values in zip(sums, (is_best, count), strict=True):
                upto = np.concatenate([[0], np.cumsum(values[links] * times)])
                out += np.diff(upto[ends]).tolist()
        return chunk.select(names).append_column("n_best", pa.array(sums[0], pa.int64())).append_column("count_sum", pa.array(sums[1], pa.int64()))

    documents = encoded.where("pairs is null").select("chunk", *names, "links", "times")
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    return documents.groupBy("chunk").cogroup(answers.groupBy("for_chunk")).applyInArrow(score, schema).withColumnRenamed("id", id_col)

"""Benchmark decontamination: documents that hold a test item, up to a few edits."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .edit_distance import nearest
from .text_batches import whole_text

WORD = re.compile(r"[^\W_]+")
GAP = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Words in lower case with single spaces between: the form in which items and documents are compared."""
    return GAP.sub(" ", text).strip().lower()


def pieces_of(item: str, errors: int) -> list[tuple[int, str]]:
    """The item in errors + 1 pieces of like length, with their places: `errors` edits leave one of them whole."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


class ItemFinder:
    """Finds test items in texts; built once per task from the items that the cluster was sent."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = {key: (text, int(len(text) * error_rate)) for key, text in items}
        self.pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self.automaton = ahocorasick.Automaton()
        for key, (text, errors) in self.items.items():
            for at, piece in pieces_of(text, errors):
                self.pieces[piece].append((key, at))
        for piece in self.pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, start, end, distance) of each occurrence, in characters of the original text."""
        form = plain(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for last, piece in self.automaton.iter(form):
            for key, at in self.pieces[piece]:
                starts[key].add(last + 1 - len(piece) - at)
        found = []
        for key, places in starts.items():
            item, errors = self.items[key]
            done = 0
            for start in sorted(places):  # pieces of one occurrence agree on its start, up to the edits
                low = max(0, done, start - errors)
                distance, end = nearest(item, form[low : start + len(item) + errors])
                if distance <= errors:
                    done = low + end
                    found.append((key, max(low, done - len(item)), done, distance))
        if not found:
            return []
        words = [m.span() for m in WORD.finditer(text)]
        first = lambda at: form.count(" ", 0, at + 1)
        return [(key, words[first(a)][0], words[first(b - 1)][1], distance) for key, a, b, distance in sorted(found)]


def _known_items(benchmark: DataFrame, item_id_col: str, item_text_col: str, error_rate: float, min_chars: int, block_bytes: int) -> Iterator[Broadcast]:
    """The benchmark's distinct items of at least `min_chars` characters, sent to all tasks block by block."""
    item = whole_text(item_text_col)
    known = benchmark.where((F.length(item) >= min_chars) & F.col(item_id_col).isNotNull()).groupBy(item.alias("text")).agg(F.min(item_id_col).alias("item"))
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    alike = F.lower(F.trim(F.regexp_replace("text", r"(?U)[\W_]+", " ")))  # one block gets all items of a form
    for block in range(blocks):
        texts: dict[str, object] = {}
        for row in known.where(F.pmod(F.xxhash64(alike), F.lit(blocks)) == block).collect():
            if len(form := plain(row["text"])) >= min_chars:
                texts[form] = min(row["item"], texts.get(form, row["item"]))
        if texts:
            yield benchmark.sparkSession.sparkContext.broadcast((sorted(texts.items()), error_rate))


def _finder(sent: Broadcast, held: list) -> tuple[ItemFinder, list]:
    """The finder of a block of items and their ids; `held` keeps it for the rest of the task."""
    if not held:
        items, error_rate = sent.value
        held += [ItemFinder([(i, form) for i, (form, _) in enumerate(items)], error_rate), [key for _, key in items]]
    return held[0], held[1]


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    error_rate: float = 0.05,
    min_chars: int = 40,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """One row per occurrence of a test item in a document: doc id, item id, start, end, distance.

    Both are compared as lower-case words with single spaces. An item of n characters allows
    n * `error_rate` edits; cut into one piece more than that, it leaves a piece whole wherever it
    occurs. An automaton finds all pieces in one pass over a document, and Myers' method measures the
    edit distance around each hit. `start` and `end` are characters of the original text.

    The items are sent to all tasks in blocks of about `block_bytes`; each block is one pass over the
    documents. Items shorter than `min_chars` in that form can't identify a leak and are never found, nor
    are those without text or id; items with one text are found under the least id. NULL texts hold nothing.
    Repeated rows and NULL document ids give their occurrences each.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    id_kind, item_kind = rows.schema["id"].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()
    names = [id_col, item_id_col, "start", "end", "distance"]
    kinds = [to_arrow_type(benchmark.schema[item_id_col].dataType), *[pa.int64()] * 3]
    schema = f"`{id_col}` {id_kind}, `{item_id_col}` {item_kind}, start long, end long, distance long"
    result = docs.sparkSession.createDataFrame([], schema)

    def finding(sent: Broadcast):
        held: list = []

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder, keys = _finder(sent, held)
            for batch in batches:
                hits = [(i, keys[key], *rest) for i, text in enumerate(batch["text"]) for key, *rest in finder.find(text.as_py())]
                if hits:
                    at, *columns = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(at)), *map(pa.array, columns, kinds)], names)

        return find

    for i, sent in enumerate(_known_items(benchmark, item_id_col, item_text_col, error_rate, min_chars, block_bytes)):
        found = rows.mapInArrow(finding(sent), schema)
        result = result.unionAll(found) if i else found
    return result


def without_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    error_rate: float = 0.05,
    min_chars: int = 40,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """The documents in which `find_items` finds nothing, with all their columns."""

    def holding(sent: Broadcast):
        held: list = []

        @F.arrow_udf("boolean")
        def holds(texts: pa.Array) -> pa.Array:
            finder, _ = _finder(sent, held)
            return pa.array([bool(finder.find(text.as_py())) for text in texts], pa.bool_())

        return holds

    for sent in _known_items(benchmark, item_id_col, item_text_col, error_rate, min_chars, block_bytes):
        docs = docs.where(~holding(sent)(whole_text(text_col)))
    return docs

"""Fill-in-middle training texts: each text cut at two places and rearranged, so that a model learns to fill the gap.

Cuts fall between units: runs of ASCII letters, and single other characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_batches import by_bytes, utf8, whole_text

#: Bytes of one block of the index.
BLOCK = 1024

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class UnitIndex:
    """Finds the n-th unit of a run of texts, and counts units and code points before any byte.

    A Fenwick tree holds both counts for blocks of fixed size, so it takes little room beside the text itself. A
    descent by halving steps finds the block, and only that block is searched.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray):
        """text: the bytes of all texts, one after the other; starts: where each begins, in ascending order."""
        letter = ((text | 32) >= 97) & ((text | 32) <= 122)
        point = (text & 0xC0) != 0x80
        unit = point.copy()
        unit[1:] &= ~(letter[1:] & letter[:-1])
        unit[starts[starts < len(text)]] = True
        blocks = len(text) // BLOCK + 1
        self.flags = np.zeros((2, blocks, BLOCK), bool)
        self.flags.reshape(2, -1)[:, : len(text)] = unit, point
        self.flags[0].reshape(-1)[len(text)] = True  # the end counts as one more unit, so that a cut can fall there
        self.tree = np.zeros((2, blocks + 1), np.int64)
        self.tree[:, 1:] = self.flags.sum(2)
        step = 1
        while step <= blocks:
            own = np.arange(step, blocks + 1 - step, 2 * step)
            self.tree[:, own + step] += self.tree[:, own]
            step *= 2
        self.top = step // 2

    def before(self, places: np.ndarray) -> np.ndarray:
        """Units and code points that start before each byte place."""
        node, inside = places // BLOCK, places % BLOCK
        counts = np.stack([(self.flags[:, b, :i]).sum(1) for b, i in zip(node.tolist(), inside.tolist(), strict=True)], 1) if len(places) else np.zeros((2, 0), np.int64)
        while node.any():
            counts = counts + self.tree[:, node]  # tree[:, 0] is 0
            node = node & (node - 1)
        return counts

    def find(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The byte place of each unit, counted from 0, and the code points before it."""
        node, (units, points) = np.zeros(len(rank), np.int64), np.zeros((2, len(rank)), np.int64)
        step = self.top
        while step:
            ahead = np.minimum(node + step, self.tree.shape[1] - 1)
            more = (node + step < self.tree.shape[1]) & (units + self.tree[0, ahead] <= rank)
            units, points = units + more * self.tree[0, ahead], points + more * self.tree[1, ahead]
            node, step = node + more * step, step // 2
        inside = np.array([np.flatnonzero(self.flags[0, b])[r] for b, r in zip(node.tolist(), (rank - units).tolist(), strict=True)], np.int64)
        return node * BLOCK + inside, points + np.array([self.flags[1, b, :i].sum() for b, i in zip(node.tolist(), inside.tolist(), strict=True)], np.int64)


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document, from a digest of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i + 1}") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    batch_bytes: int = 1 << 22,
) -> DataFrame:
    """One row per document: its id, n_units, form, prefix_chars, middle_chars and output.

    The form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) for suffix_first_percent of those rearranged,
    or plain: plain_percent of all texts, the empty ones and those that hold a mark stay as they are, and prefix_chars
    and middle_chars are NULL. Both cuts are drawn evenly from all places between units, both ends included. The draws
    depend on the seed and the document's id only, so a repeated run gives the same output.

    A NULL text counts as empty. Repeated rows and NULL ids give a row each.
    """
    marks = [mark.encode() for mark in MARKS]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", batch_bytes):
            text, offsets = utf8(batch["text"])
            index = UnitIndex(text, offsets[:-1])
            units, points = index.before(offsets)
            sizes = np.diff(units)
            draw = [batch[f"draw{i}"].to_numpy() for i in (1, 2, 3, 4)]
            cuts = np.sort([draw[0] % (sizes + 1), draw[1] % (sizes + 1)], 0)
            (first, second), (to_first, to_second) = (a.reshape(2, -1) for a in index.find((units[:-1] + cuts).ravel()))
            forms, output, data = [], [], text.tobytes()
            for i, (a, b, c, d) in enumerate(zip(offsets[:-1].tolist(), first.tolist(), second.tolist(), offsets[1:].tolist(), strict=True)):
                whole = data[a:d]
                if a == d or draw[2][i] % 100 >= 100 - plain_percent or any(mark in whole for mark in marks):
                    forms.append("plain")
                    output.append(whole)
                    continue
                prefix, suffix = marks[0] + data[a:b], marks[1] + data[c:d]
                forms.append("spm" if draw[3][i] % 100 < suffix_first_percent else "psm")
                output.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + marks[2] + data[b:c])
            plain = np.array(forms, object) == "plain"
            columns = [
                pa.array(sizes),
                pa.array(forms, pa.string()),
                pa.array(to_first - points[:-1], mask=plain),
                pa.array(to_second - to_first, mask=plain),
                pa.array(output, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).alias("id"), *_draws(id_col, seed), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(rearrange, schema).withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of fill_in_middle was made of."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)), -1)  # what stands after each mark, and before the first nothing
    before, after = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(before, parts[3], after))

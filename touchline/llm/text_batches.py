"""Arrow helpers for functions that read whole texts batch by batch."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def whole_text(column: str) -> Column:
    """The text of a column, with NULL as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def tokenizer_file(path: str) -> str:
    """An absolute path as it is; a file's name within the folder that TOKENIZER_DIR names on this machine."""
    return path if os.path.isabs(path) else os.path.join(os.environ["TOKENIZER_DIR"], path)


def free_memory() -> None:
    """Give memory that is no longer used back to the system. Python workers outlive their tasks, and others need the room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts take `most` bytes at most, or one row if its text is longer."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    free_memory()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts without NULLs, and where each text starts (one more entry than texts)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return text, at - at[0]

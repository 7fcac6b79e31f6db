"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_batches import by_bytes, tokenizer_file, whole_text

#: Where byte-level pre-tokenizers always end a piece, and which no special token contains: between a letter or
#: digit and white space or a wide punctuation mark, after the only line end between two lines, and between a
#: Latin letter and a digit (so that texts without spaces, such as Chinese prose or encoded data, are split too).
SAFE_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[ \n，。、！？；：])|(?<=\S\n)(?=[^\W_])|(?<=[A-Za-z])(?=[0-9])")


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_safely(text: str, size: int) -> list[str]:
    """Parts of about `size` characters whose token counts add up to the whole text's.

    A text without a safe boundary after `size` characters stays whole up to the next one.
    """
    parts, start = [], 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 512,
    batch_bytes: int = 1 << 20,
    part_chars: int = 1 << 16,
) -> DataFrame:
    """One row per document: its id, n_bytes (UTF-8), n_tokens, and over_limit (more than `limit` tokens).

    `tokenizer` is a tokenizers JSON file with a byte-level pre-tokenizer: a path, or a name in the
    folder that TOKENIZER_DIR names. No special tokens are added; those written out in a text count as
    the file's defaults have it. Texts are encoded in batches of about `batch_bytes`, long ones in parts
    cut at safe boundaries, so what the tokenizer holds doesn't grow with the longest text. Only the counts leave
    the task. A NULL text counts as empty (0 tokens); repeated rows and NULL ids give a row each.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_file(tokenizer)).encode_batch_fast
        for batch in by_bytes(batches, "text", batch_bytes):
            parts = [split_safely(text, part_chars) for text in batch["text"].to_pylist()]
            flat = [part for own in parts for part in own]
            counts: list[int] = []
            while len(counts) < len(flat):
                take, size = len(counts), 0
                while take < len(flat) and size < batch_bytes:
                    size += 4 * len(flat[take]) if len(parts) == 1 else len(flat[take])
                    take += 1
                counts += [len(e) for e in encode(flat[len(counts) : take], add_special_tokens=False)]
            starts = np.cumsum([0] + [len(own) for own in parts[:-1]])
            sums = np.add.reduceat(np.array(counts, np.int64), starts)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(sums)], ["id", "n_bytes", "n_tokens"])

    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(lengths, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

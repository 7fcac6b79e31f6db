"""Quality rules: word, symbol and repetition counts, and bands of zstandard compression ratios."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_batches import WHITE_SPACE, whole_text

#: Allowed ratios of size to compressed size by length: from so many bytes on, the least and the most.
#: Short texts hardly compress, long prose reaches 2 to 3; random letters stay near 1.3, repeats go past 5.
BANDS = ((0, 0.0, 3.0), (200, 0.9, 4.0), (500, 1.2, 4.5), (2000, 1.5, 5.0), (8000, 1.6, 6.0))

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 8

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, worst_ratio double, bad_chunks double, base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of `window` words (a power of two) that the text has twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    code = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    width = 1
    while width < window:  # equal codes: equal windows of twice the width
        _, code = np.unique(code[:-width] * len(words) + code[width:], return_inverse=True)
        width *= 2
    twice = np.bincount(code)[code] > 1
    change = np.zeros(len(words) + 1, np.int64)
    change[: len(twice)] += twice
    change[window : window + len(twice)] -= twice
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _outside(ratio: float, size: int, bands) -> bool:
    _, low, high = next(band for band in reversed(bands) if size >= band[0])
    return not low <= ratio <= high


def compression(text: bytes, squeeze, chunk_bytes: int, bands) -> tuple[float, float, float, bool]:
    """Ratio of the whole text, the chunk ratio farthest from it, the share of chunks outside their band, and whether the whole is inside."""
    if not text:
        return 1.0, 1.0, 0.0, True
    ratio = len(text) / len(squeeze(text))
    if len(text) <= chunk_bytes:
        return ratio, ratio, 0.0, not _outside(ratio, len(text), bands)
    view = memoryview(text)
    sizes = [(len(part), len(part) / len(squeeze(part))) for part in (view[i : i + chunk_bytes] for i in range(0, len(text), chunk_bytes))]
    worst = max((r for _, r in sizes), key=lambda r: abs(np.log(r / ratio)))
    return ratio, worst, sum(_outside(r, n, bands) for n, r in sizes) / len(sizes), not _outside(ratio, len(text), bands)


def quality_measures(
    text: Column,
    bands: tuple[tuple[int, float, float], ...] = BANDS,
    chunk_bytes: int = 4096,
    most_bad_chunks: float = 0.3,
    level: int = 3,
) -> Column:
    """Counts, compression ratios and verdict of a text, as one struct.

    Words are runs without ASCII white space. base_failed: fewer than 20 words, or over 30 % of them in
    repeated 8-word windows. A text is kept if it passes that, its whole ratio lies in the band for its
    length, and at most `most_bad_chunks` of its `chunk_bytes` chunks lie outside theirs (chunks are
    looked at in texts longer than one). The last chunk is judged by its own length.

    NULL counts as empty: no words, so it fails.
    """

    @F.arrow_udf(RESULT)
    def measure(texts: pa.Array) -> pa.Array:
        squeeze = zstandard.ZstdCompressor(level=level, write_checksum=False).compress
        rows = []
        for scalar in texts:
            own = scalar.as_py()
            words = own.split()  # of bytes: at ASCII white space only
            ratio, worst, bad, inside = compression(own, squeeze, chunk_bytes, bands)
            n_repeats = repeated_words(words)
            failed = len(words) < 20 or 100 * n_repeats > 30 * len(words)
            rows.append(
                (
                    len(words),
                    len(own.translate(None, WHITE_SPACE + CONTINUATION)),
                    len(own) - len(own.translate(None, SYMBOLS)),
                    repeated_lines(own),
                    n_repeats,
                    ratio,
                    worst,
                    bad,
                    failed,
                    not failed and inside and bad <= most_bad_chunks,
                )
            )
        return pa.StructArray.from_arrays(list(map(pa.array, zip(*rows, strict=True))), [part.split()[0] for part in RESULT.split(", ")])

    return measure(text.cast("binary"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """One row per document: its id and the `quality_measures` of its text. Repeated rows and NULL ids give a row each."""
    return docs.select(F.col(id_col), quality_measures(whole_text(text_col), **limits).alias("measures")).select(id_col, "measures.*")


def good_documents(docs: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The documents whose text `quality_measures` keeps, with all their columns."""
    return docs.where(quality_measures(whole_text(text_col), **limits)["kept"])

"""SentencePiece encoding that knows which bytes of the text each piece came from, and decoding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_batches import by_bytes, tokenizer_file, whole_text

SPACE_MARK = "▁"


def read_character_map(blob: bytes) -> dict[str, str]:
    """The rules (text to its normal form) of a compiled character map.

    The map is a double-array trie, its size in front and the normal forms behind, each ended by a zero byte.
    In a unit of the trie, bits 0-7 and 31 hold the label, bit 8 says that a key ends here, and the rest
    leads to the children; the unit of a key's end holds the place of its normal form.
    """
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units, forms = np.frombuffer(blob, "<u4", size // 4, 4), blob[4 + size :]
    labels = np.arange(1, 256)
    rules, nodes = {}, [(0, b"")]
    while nodes:
        place, key = nodes.pop()
        unit = int(units[place])
        base = place ^ (unit >> 10 << (8 if unit & 0x200 else 0))
        if key and unit & 0x100:
            at = int(units[base]) & 0x7FFFFFFF
            rules[key.decode()] = forms[at : forms.index(b"\0", at)].decode()
        below = base ^ labels
        inside = below < len(units)
        fits = inside & ((units[np.where(inside, below, 0)] & 0x800000FF) == labels)
        nodes += [(int(p), key + bytes([c])) for p, c in zip(below[fits], labels[fits].tolist(), strict=True)]
    return rules


class Normaliser:
    """Applies a model's character map and white-space rules, and records where each byte came from."""

    def __init__(self, rules: dict[str, str], dummy_prefix: bool, trim: bool):
        self.rules, self.dummy_prefix, self.trim = rules, dummy_prefix, trim
        self.longest = max(map(len, rules), default=0)
        single = "".join(re.escape(k) for k in rules if len(k) == 1)
        second = "".join(re.escape(c) for c in {k[1] for k in rules if len(k) > 1})
        starts = [f"[{single}]"] * bool(single) + [f".(?=[{second}])"] * bool(second)
        self.may_start = re.compile("|".join(starts), re.DOTALL) if rules else None

    def _mapped(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes after the character map, and for each the source bytes it stands for (start, end)."""
        if not self.may_start:
            raw = np.frombuffer(text.encode(), np.uint8)
            at = np.arange(len(raw), dtype=np.int32)
            return raw, at, at + 1
        out, starts, ends, done, source = [], [], [], 0, 0

        def put(form: bytes, low: np.ndarray, high: np.ndarray) -> None:
            out.append(form)
            starts.append(low)
            ends.append(high)

        def copy(part: str) -> int:
            form = part.encode()
            at = np.arange(source, source + len(form), dtype=np.int32)
            put(form, at, at + 1)
            return source + len(form)

        found = self.may_start.search(text)
        while found:
            at = found.start()
            key = next((text[at : at + n] for n in range(self.longest, 0, -1) if text[at : at + n] in self.rules), None)
            if key is None:
                found = self.may_start.search(text, at + 1)
                continue
            source = copy(text[done:at])
            form, size = self.rules[key].encode(), len(key.encode())
            put(form, np.full(len(form), source, np.int32), np.full(len(form), source + size, np.int32))
            source, done = source + size, at + len(key)
            found = self.may_start.search(text, done)
        copy(text[done:])
        return np.frombuffer(b"".join(out), np.uint8), np.concatenate(starts), np.concatenate(ends)

    def __call__(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normal form in UTF-8, and the source bytes (start, end) of each of its bytes."""
        raw, start, end = self._mapped(text)
        if self.trim:  # no white space at either end, single spaces within
            space = raw == 32
            keep = ~space
            keep[1:] |= ~space[:-1]
            keep &= np.cumsum(~space) > 0
            if space.size and space[-1]:
                last = np.flatnonzero(~space)
                keep[last[-1] + 1 if last.size else 0 :] = False
            raw, start, end = raw[keep], start[keep], end[keep]
        if not len(raw):
            return b"", start, end
        mark = np.frombuffer(SPACE_MARK.encode(), np.uint8)
        times = np.where(raw == 32, len(mark), 1)
        wide = np.repeat(raw, times)
        wide[wide == 32] = np.tile(mark, np.count_nonzero(raw == 32))
        start, end = np.repeat(start, times), np.repeat(end, times)
        if self.dummy_prefix:
            before = np.full(len(mark), start[0], np.int32)
            wide, start, end = np.concatenate([mark, wide]), np.concatenate([before, start]), np.concatenate([before, end])
        return wide.tobytes(), start, end


class PieceEncoder:
    """One model: ids of texts, and the source bytes of each piece."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        self.normalise = Normaliser(read_character_map(spec.precompiled_charsmap), spec.add_dummy_prefix, spec.remove_extra_whitespaces)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.sizes = np.array(
            [0 if self.library.is_control(i) else 1 if self.library.is_byte(i) else len(self.library.id_to_piece(i).encode()) for i in ids]
        )

    def encode(self, texts: list[str], ends: bool) -> list[list[int]]:
        return self.library.encode(texts, add_bos=ends, add_eos=ends, num_threads=1)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The source bytes (start, end) of each id; begin and end ids and a lone prefix mark have empty spans."""
        form, start, end = self.normalise(text)
        sizes = self.sizes[ids]
        unknown = ids == self.library.unk_id()
        if unknown.any():  # their pieces aren't in the vocabulary, so the library has to say how long they are
            inner = [len(p.encode()) for p in self.library.encode(text, out_type=str)]
            sizes[np.flatnonzero(~np.isin(ids, [self.library.bos_id(), self.library.eos_id()]))] = inner
        upto = np.cumsum(sizes)
        if upto.size and upto[-1] != len(form):
            raise ValueError(f"the pieces cover {upto[-1]} of {len(form)} normalised bytes")
        size = np.int32(len(text.encode()))
        first = np.append(start, size)[upto - sizes]
        return first, np.where(sizes > 0, np.append(end, size)[upto - 1], first)


@cache
def piece_encoder(path: str) -> PieceEncoder:
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


RESULT = "n_tokens long, ids binary, starts array<int>, ends array<int>, decoded string"


def encode_pieces(
    docs: DataFrame,
    model: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    add_ends: bool = True,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """One row per document: its id and n_tokens, ids, starts, ends and decoded.

    `model` is a SentencePiece model: a path, or a name in the folder that TOKENIZER_DIR names. `ids`
    holds the ids as little-endian unsigned 32-bit integers, the form in which token files keep them,
    with the begin and end ids if `add_ends`. `starts` and `ends` are the bytes of the original UTF-8 text
    that each piece stands for. `decoded` is what the model makes of the ids.

    A NULL text counts as empty: only the begin and end ids. Repeated rows and NULL ids give a row each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file(model))
        for batch in by_bytes(batches, "text", batch_bytes):
            texts = batch["text"].to_pylist()
            ids = encoder.encode(texts, add_ends)
            packed = [np.array(own, np.uint32) for own in ids]
            spans = [encoder.spans(text, own) for text, own in zip(texts, packed, strict=True)]
            columns = [
                pa.array([len(own) for own in ids], pa.int64()),
                pa.array([own.astype("<u4").tobytes() for own in packed], pa.binary()),
                *(_lists([pair[side] for pair in spans]) for side in (0, 1)),
                pa.array(encoder.decode(ids), pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_tokens", "ids", "starts", "ends", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts).astype(np.int32))

"""Aligned tokens against a plain version that compares every two tokens."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.text_batches import tokenizer_file
from touchline.llm.token_alignment import ByteTokens, align_tokens, gallop

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(0, 400), min_size=1, max_size=80), st.sets(st.integers(0, 400), max_size=200))
def test_gallop_equals_a_plain_search(short, long):
    short, long = np.sort([*short]), np.sort([*long | {401}])
    assert gallop(short, long).tolist() == np.searchsorted(long, short).tolist()


def pieces(text):
    """(id, bytes) of each token, as the two libraries have them."""
    a = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    to_byte = lambda c: ord(c) if ord(c) < 256 else hidden[ord(c) - 256]
    ids = a.encode(" " + text, add_special_tokens=False).ids
    yield [(i, bytes(map(to_byte, a.id_to_token(i)))) for i in ids]
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    yield [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]


def plain_version(text):
    """(groups, links) of one text."""
    sides = list(pieces(text)) if text else [[], []]
    if any(b"".join(b for _, b in side) != b" " + text.encode() for side in sides):
        return "", [], 0, 0
    spans = []
    for side in sides:
        ends = np.cumsum([len(b) for _, b in side]).tolist()
        spans.append([(i, start, end) for (i, _), start, end in zip(side, [0, *ends], ends, strict=False)])
    links = [(a[0], b[0]) for a in spans[0] for b in spans[1] if a[1] < b[2] and b[1] < a[2]]
    cuts = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
    inside = lambda side, low, high: ",".join(str(i) for i, start, end in side if low <= start and end <= high)
    groups = ";".join(f"{inside(spans[0], low, high)}|{inside(spans[1], low, high)}" for low, high in zip([0, *cuts], cuts, strict=False))
    return groups, links, len(sides[0]), len(sides[1])


TEXTS = [
    None, "", " ", "Hello  world, it's here", "unbelievable über_größe's\n\n x", "<|endoftext|> and </s> <s> are text", "日本語のテキスト 🙂👩‍👩‍👧",
    "a ▁ mark", "x" * 300, "\t\t \n   end  ", "twice the same words twice the same words", "\u0000 zero",
]


def test_equals_the_plain_version(spark):
    rows = [(i, text, "clash") for i, text in enumerate([*TEXTS, *TEXTS[3:6]])] + [(None, "twice", "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    known = [(i, plain_version(text or "")) for i, text, _ in rows]
    counts = Counter(link for _, (_, links, *_) in known for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    want = [
        (i, n_a, n_b, groups.count("|"), len(links), groups, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (groups, links, n_a, n_b) in known
    ]
    key = lambda r: tuple((v is None, v) for v in r)
    got = align_tokens(docs, BYTE_TOKENIZER, PIECE_MODEL, chunk_bytes=60)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(want, key=key)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    swapped = align_tokens(docs, PIECE_MODEL, BYTE_TOKENIZER, keep_groups=lambda g: F.substring(g, 1, 3))
    assert sorted(r.n_links for r in swapped.collect()) == sorted(w[4] for w in want)
    assert align_tokens(docs.limit(0), BYTE_TOKENIZER, PIECE_MODEL).count() == 0


def test_long_white_space_has_the_same_tokens():
    tokens = ByteTokens(tokenizer_file(BYTE_TOKENIZER))
    for text in (" " * 30000 + "x", "a" + "\n" * 25000, "b" * 30000):
        assert tokens.encode(text) == tokens.plain.encode(" " + text, add_special_tokens=False).ids

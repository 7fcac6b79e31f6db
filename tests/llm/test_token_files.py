import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from touchline.llm.pieces import Normaliser, encode_pieces, piece_encoder, read_character_map
from touchline.llm.text_batches import tokenizer_file
from touchline.llm.token_counts import _tokenizer, count_tokens, split_safely

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"

TEXTS = [
    "", " ", "Hello  world,\n\n it's <|endoftext|> here </s>", "  ﬁne ① Ａ　ｶﾞ é  x\t\r\n ", "日本語のテキスト 🙂👩‍👩‍👧", "x" * 5000, "a b\n" * 3000,
    "\u0000​﻿▁ ▁▁", "no   end ", "12 34.5% über_größe's",
]
odd_text = st.text(st.sampled_from("ab 1²_'\n字，。\t.ßéｶﾞﾞ①ﬁ▁　­́🙂<|endoftext>"), max_size=60)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "twice", "x"), (None, "twice", "x"), (99, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library(docs):
    encode = _tokenizer(tokenizer_file(BYTE_TOKENIZER)).encode
    expected = sorted((t, len(t.encode()), n := len(encode(t, add_special_tokens=False)), n > 512) for t in [*TEXTS, "twice", "twice", ""])
    out = count_tokens(docs, BYTE_TOKENIZER, part_chars=50, batch_bytes=200).collect()
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in out) == sorted(e[1:] for e in expected)
    assert count_tokens(docs.limit(0), BYTE_TOKENIZER).count() == 0


@settings(max_examples=150, deadline=None)
@given(odd_text, st.integers(1, 9))
def test_split_texts_have_the_same_tokens(text, size):
    encode = _tokenizer(tokenizer_file(BYTE_TOKENIZER)).encode
    parts = split_safely(text, size)
    assert "".join(parts) == text
    assert [i for part in parts for i in encode(part, add_special_tokens=False).ids] == encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["这家图书馆九点开门。\n" * 3000, "读书，写字，" * 4000, "Zm9vYmFy8QxT" * 3000], ids=["lines", "one line", "encoded"])
def test_long_texts_without_spaces_are_split(text):
    encode = _tokenizer(tokenizer_file(BYTE_TOKENIZER)).encode
    parts = split_safely(text, 1000)
    assert max(map(len, parts)) < 1100 and "".join(parts) == text
    assert sum(len(encode(part, add_special_tokens=False)) for part in parts) == len(encode(text, add_special_tokens=False))


def joined_bytes(encoder, pieces):
    """(start, end) of each piece, those of successive single bytes as one: the library gives a character's bytes to its last."""
    out, inside = [], False
    for i, start, end in pieces:
        if inside and encoder.library.is_byte(i):
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
        inside = encoder.library.is_byte(i)
    return out


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(odd_text)
def test_spans_equal_the_library(text):
    encoder = piece_encoder(tokenizer_file(PIECE_MODEL))
    (ids,) = encoder.encode([text], False)
    start, end = encoder.spans(text, np.array(ids, np.uint32))
    known = encoder.library.encode(text, return_type="proto").pieces
    assert joined_bytes(encoder, zip(ids, start.tolist(), end.tolist(), strict=True)) == joined_bytes(encoder, [(p.id, p.begin, p.end) for p in known])


@pytest.mark.parametrize("name", ["nmt_nfkc", "nfkc_cf"])
def test_compiled_maps_normalise_as_in_the_library(name):
    library = sentencepiece.SentencePieceNormalizer(rule_name=name, add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False)
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own, draw = Normaliser(read_character_map(spec.precompiled_charsmap), False, False), random.Random(1)
    for _ in range(500):
        text = "".join(draw.choice("ab ﬁ①ＡｶﾞﾊﾟÅé\u0301\u0308Öö\u00ad\u200b\t\n　㍿ß🙂각ᄀ") for _ in range(draw.randrange(12)))
        form, start, end = own(text)
        assert form.decode().replace("▁", " ") == library.normalize(text)
        assert (start <= end).all() and (np.diff(start) >= 0).all()
    assert own("ﬁx")[1].tolist() == [0, 0, 3] and own("ﬁx")[2].tolist() == [3, 3, 4]


def test_ids_and_text_equal_the_library(docs):
    encoder = piece_encoder(tokenizer_file(PIECE_MODEL))
    out = {r.doc_id: r for r in encode_pieces(docs, PIECE_MODEL, batch_bytes=100).collect()}
    for i, text in [*enumerate(TEXTS), (None, "twice"), (99, "")]:
        ids = encoder.library.encode(text, add_bos=True, add_eos=True)
        row = out[i]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == encoder.library.decode(ids)
        assert len(row.starts) == len(row.ends) == len(ids)

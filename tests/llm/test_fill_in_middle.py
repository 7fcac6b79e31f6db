"""Rearranged texts against a plain version that cuts a list of units."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.llm.fill_in_middle import BLOCK, UnitIndex, fill_in_middle, original_text

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def plain_version(doc_id, text):
    draws = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = ["", None, "a", "word word", "ab1cd\n\n é日本語🙂x", "<P> in a text", "< P><S", "x" * 5000, "é" * 3000, "ab " * 2000, "\u0000<M", "Größe_3 kg"]


def test_equals_the_plain_version(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(15 * len(TEXTS))] + [(7, "twice", "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = fill_in_middle(docs, batch_bytes=20_000).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted((tuple(r)[:-1] for r in out), key=key) == sorted(((i, *plain_version(i, text or "")) for i, text, _ in rows), key=key)
    assert sorted(r.back for r in out) == sorted(text or "" for _, text, _ in rows)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert fill_in_middle(spark.createDataFrame([(None, "no id")], "doc_id long, text string")).count() == 1


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("abZ 1\n_éß日🙂"), max_size=12), min_size=1, max_size=8), st.sampled_from([0, 1, BLOCK - 2, 3 * BLOCK + 5]))
def test_index_finds_every_unit(texts, padding):
    texts = ["x1" * (padding // 2), *texts]
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    index = UnitIndex(np.frombuffer(b"".join(data), np.uint8), offsets[:-1])
    units = [u for t in texts for u in UNIT.findall(t)]
    ends = np.cumsum([0, *[len(u.encode()) for u in units]])
    place, points = index.find(np.arange(len(units) + 1))
    assert place.tolist() == ends.tolist() and points.tolist() == np.cumsum([0, *map(len, units)]).tolist()
    counts = index.before(offsets)
    assert counts[0].tolist() == np.cumsum([0, *[len(UNIT.findall(t)) for t in texts]]).tolist()
    assert counts[1].tolist() == np.cumsum([0, *map(len, texts)]).tolist()

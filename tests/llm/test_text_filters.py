"""Quality measures and benchmark items, against plain versions of the same rules."""

import random
import re

import pytest

from touchline.llm.decontaminate import find_items, plain, without_items
from touchline.llm.edit_distance import edit_distance, nearest
from touchline.llm.quality_rules import good_documents, judge_quality

WORDS = [a + b for a in "ka lo mi re su ta".split() for b in "n da vo phe li".split()]


def prose(seed, n, words=WORDS):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + ("\n" if i % 9 == 8 else "") for i in range(n))


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)


def test_counts_equal_a_plain_version(spark):
    again = prose(1, 12)
    texts = ["", "\x0b \x0c\n", "one", f"{again} x {again}\n{again}", "a b\n\na b\n a b\r\n" * 4, "é# 　🙂 *\x00 $%&|<>\x85", prose(2, 90), "w " * 40]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    out = {r.doc_id: r for r in judge_quality(spark.createDataFrame([*rows, (50, None, 0)], "doc_id long, text string, n_words int")).collect()}
    for i, text, _ in [*rows, (50, "", 0)]:
        row = out[i]
        own = counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == own, text
        assert row.base_failed == (own[0] < 20 or 100 * own[4] > 30 * own[0])
        assert not (row.kept and row.base_failed)


def test_bands_reject_repeats_and_noise(spark):
    draw = random.Random(3)
    natural = [a + b + c for a in WORDS for b in WORDS[::3] for c in WORDS[::7]]  # words as varied as those of a language
    cases = {
        "prose": (prose(4, 3000, natural), True),
        "short prose": (prose(5, 60, natural), True),
        "noise": (" ".join("".join(chr(draw.randrange(33, 126)) for _ in range(12)) for _ in range(2000)), False),
        "few words": (prose(6, 8000, WORDS[:3]), False),
        "noise within": (prose(7, 1500, natural) + " ".join("".join(chr(draw.randrange(33, 126)) for _ in range(12)) for _ in range(1200)), False),
    }
    docs = spark.createDataFrame([(k, text, k) for k, (text, _) in cases.items()], "doc_id string, text string, kept string")
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, (_, good) in cases.items() if good}
    assert good_documents(docs.limit(0)).count() == 0


def test_noise_in_the_second_of_two_chunks_is_rejected(spark):
    draw = random.Random(9)
    natural = [a + b + c for a in WORDS for b in WORDS[::3] for c in WORDS[::7]]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    noise = " ".join("".join(draw.choice(letters) for _ in range(9)) for _ in range(400))
    good = prose(10, 1500, natural)
    row, clean = judge_quality(spark.createDataFrame([(1, good[:4000] + noise[:3900]), (2, good[:7900])], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row.ratio > 1.5 and row.bad_chunks == 0.5 and not row.kept
    assert clean.bad_chunks == 0 and clean.kept


def slow_distance(a, b, anywhere=False):
    row = [0] * (len(b) + 1) if anywhere else list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return min(row) if anywhere else row[-1]


def test_distances_equal_the_table_method():
    draw = random.Random(5)
    for _ in range(300):
        a, b = ("".join(draw.choice("abc") for _ in range(draw.randrange(n))) for n in (90, 99))
        assert edit_distance(a, b) == slow_distance(a, b)
        if a:
            assert nearest(a, b)[0] == slow_distance(a, b, True)


def edited(text, n, seed):
    draw, out = random.Random(seed), list(text)
    for _ in range(n):
        at = draw.randrange(len(out))
        out[at : at + draw.randrange(2)] = draw.choice(["", "q", "zz"[:1]])
    return "".join(out)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(i, prose(100 + i, 15 + 4 * i)) for i in range(6)]
    odd = [(6, "too short"), (7, None), (None, prose(300, 30)), (8, items[0][1].upper())]
    return spark.createDataFrame([*items, *odd], "item_id int, text string"), dict(items)


def test_items_are_found_up_to_the_error_rate(spark, benchmark):
    table, items = benchmark
    docs, expected = [], set()
    for i, item in items.items():
        form = plain(item)
        for errors in (0, 1, int(0.05 * len(form)), 4 * len(form) // 10):
            doc = len(docs)
            text = f"{prose(doc, 40)} {edited(form, errors, doc)} {prose(doc + 50, 30)}"
            docs.append((doc, text, "x"))
            expected |= {(doc, key) for key, own in items.items() if slow_distance(plain(own), plain(text), True) <= int(0.05 * len(plain(own)))}
    docs += [(900, None, None), (901, "", None), (902, prose(902, 500), None), (None, items[0], None), (None, items[0], None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    out = find_items(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in out} == expected | {(None, 0)}
    assert sum(r.doc_id is None for r in out) == 2
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in out:
        form = plain(items[r.item_id])
        assert slow_distance(form, plain(texts[r.doc_id][r.start : r.end]), False) <= 0.05 * len(form) + 12  # whole words
    several = find_items(docs, table, block_bytes=300)
    assert sorted(map(str, several.collect())) == sorted(map(str, out))
    clean = without_items(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {doc for doc, _ in expected} - {None}
    assert find_items(docs, table.limit(0)).count() == 0 and without_items(docs, table.limit(0)).count() == docs.count()

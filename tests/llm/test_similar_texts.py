"""Similar lines and documents, against comparisons of every two."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm.edit_distance import edit_distance, edit_distances
from touchline.llm.line_dedup import BANDS, _in_parts, _near_prints, _one_gap, packed, repeated_lines, without_lines, word_counts
from touchline.llm.links import with_possible_match
from touchline.llm.ngram_join import one_of_each_class, similar_documents
from touchline.workspace import Scratch, shared_dir

WORDS = [a + b for a in "ka lo mi re su ta ne wo".split() for b in "n da vo phe li r".split()]


def prose(draw, n):
    return [draw.choice(WORDS) for _ in range(n)]


def shingles(text, n=5):
    words = text.lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def classes_of(texts, similarity=0.8):
    """By text: its class and how many others it is linked with."""
    sets, near = [shingles(t or "") for t in texts], [set() for _ in texts]
    for i, a in enumerate(sets):
        near[i] = {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) / len(a | b) >= similarity}
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(texts))]
    return root, [len(n) for n in near]


def families(draw):
    """Texts in groups of copies with more and more words changed, some of them across the threshold."""
    texts = []
    for size in (1, 2, 2, 3, 5, 8, 40):
        base = prose(draw, draw.choice([7, 60, 200]))
        for i in range(size):
            own = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
                own[draw.randrange(len(own))] = draw.choice(WORDS)
            texts.append(" ".join(own).upper() if i % 3 == 1 else "\n".join(own))
    draw.shuffle(texts)
    return [*texts, *(" ".join(prose(draw, 50)) for _ in range(60)), "", None, " \n", "one", "One", "two words"]


@pytest.mark.parametrize("limit", [1024, 4])  # 4: nearly every bucket is split again
def test_classes_equal_those_of_all_pairs(spark, limit):
    texts = families(random.Random(limit))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    root, links = classes_of(texts)
    out = {r.doc_id: r for r in similar_documents(docs, limit=limit).collect()}
    assert [out[i].class_id for i in range(len(texts))] == root
    assert [out[i].n_links for i in range(len(texts))] == links
    kept = one_of_each_class(docs, limit=limit)
    assert kept.columns == docs.columns
    assert sorted(root[r.doc_id] for r in kept.collect()) == sorted(set(root))


def test_texts_of_shared_passages_lose_no_links_to_splits(spark):
    draw = random.Random(11)
    passages = [prose(draw, 25) for _ in range(12)]
    texts = []
    for _ in range(250):
        own = [word for passage in draw.sample(passages, 5) for word in passage] + prose(draw, 20)
        near = list(own)
        near[draw.randrange(len(own))] = near[draw.randrange(len(own))] = "other"
        texts += [" ".join(own), " ".join(near)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = classes_of(texts)[1]
    found = {r.doc_id: r.n_links for r in similar_documents(docs, limit=8).collect()}
    assert sum(links) >= 400
    assert sum(found.values()) >= 0.999 * sum(links)


def test_near_copies_of_one_text_are_compared_in_one_large_bucket(spark):
    draw = random.Random(13)
    base, texts = prose(draw, 120), []
    for i in range(300):
        own = list(base)
        for _ in range(draw.choice([1, 2, 3, 5])):
            own[draw.randrange(len(own))] = f"other{i}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scratch = Scratch(spark, "near-copies")
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs, limit=64, scratch=scratch).collect()}
    assert [found[i] for i in range(len(texts))] == list(zip(*classes_of(texts), strict=True))
    large = spark.read.parquet(f"{scratch.path}/buckets").where("n > 64")
    assert 250 < large.count() == large.select("node").distinct().count()


def test_distances_of_many_pairs_equal_those_of_each():
    draw = random.Random(3)
    lines = [[draw.randrange(6) for _ in range(draw.choice([1, 2, 5, 30, 63, 64, 90]))] for _ in range(120)]
    sizes = np.array([len(line) for line in lines])
    a, b = (np.array([draw.randrange(len(lines)) for _ in range(9000)]) for _ in "ab")
    short = np.minimum(sizes[a], sizes[b]) <= 64
    a, b = a[short], b[short]
    found = edit_distances(np.concatenate(lines).astype("<u4"), np.cumsum(sizes) - sizes, sizes, a, b)
    assert found.tolist() == [edit_distance(lines[i], lines[j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)]


def test_edits_around_one_gap_are_the_distance_or_more():
    draw = random.Random(5)
    for n in (0, 1, 5, 80) * 20:
        a = [draw.randrange(40) for _ in range(n)]
        b = [draw.randrange(40) if draw.random() < 0.1 else w for w in a if draw.random() < 0.95]
        assert edit_distance(a, b) <= _one_gap(np.array(a), np.array(b)) <= max(len(a), len(b))
    assert _one_gap(np.arange(100), np.array([0, 7, *range(2, 50), *range(53, 99), 1])) == 5


def test_long_lines_that_differ_in_a_fifth_of_their_words_are_found(spark):
    draw, lines = random.Random(9), []
    for n in (62, 75, 100, 200) * 40:
        line = [f"{draw.choice(WORDS)}{int(draw.paretovariate(0.5)) % 10**6:x}g" for _ in range(n)]
        changed = list(line)
        for i in draw.sample(range(n), n // 5):
            changed[i] = draw.choice(WORDS)
        lines += [line, changed]
    found = repeated_lines(spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} <= set(range(1, len(lines), 2))
    assert len(found) >= 0.95 * len(lines) / 2


def test_odd_documents(spark):
    text = " ".join(prose(random.Random(2), 40))
    rows = [(5, text), (5, text), (5, "another text of this id"), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(((r.doc_id, r.class_id, r.n_links) for r in similar_documents(docs).collect()), key=str)
    assert out == sorted([(5, 5, 2), (5, 5, 2), (5, 5, 0), (None, 5, 2), (None, None, 0)], key=str)
    assert one_of_each_class(docs).count() == 3
    assert similar_documents(docs.limit(0)).count() == 0 and one_of_each_class(docs.limit(0)).count() == 0


def test_repeated_and_fuzzy_lines_stay_once(spark):
    draw = random.Random(4)
    line = [" ".join(prose(draw, n)) for n in (12, 12, 20, 30)]
    changed = line[2].split()
    changed[7] = "wordnada"
    rows = [
        (1, f"{line[0]}\n{line[1]}\nshort one\n"),
        (2, f"{line[1].upper()}!\n{' '.join(changed)}\nshort one"),
        (3, f"{line[2]}\n{line[3]}\n{line[3]}"),
        (4, line[0]),
        (5, line[0]), (5, f"x\n{' '.join(prose(draw, 15))}"),  # one id, two texts
        (6, None), (7, ""), (None, line[0]),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, lines string")
    removed = repeated_lines(docs)
    assert {(r.doc_id, tuple(sorted(r.lines))) for r in removed.collect()} == {(2, (0, 2)), (3, (0, 2)), (4, (0,)), (5, (0,))}
    rest = without_lines(docs, removed, count_col="n_removed")
    assert rest.columns == [*docs.columns, "n_removed"]
    expected = [
        (1, rows[0][1], 0), (2, " ".join(changed), 2), (3, line[3], 2), (4, "", 1),
        (5, "", 1), (5, rows[5][1], 0), (6, None, 0), (7, "", 0), (None, line[0], 0),
    ]
    assert sorted(((r.doc_id, r.text, r.n_removed) for r in rest.collect()), key=str) == sorted(expected, key=str)
    assert without_lines(docs.limit(0), repeated_lines(docs.limit(0))).count() == 0


def test_most_of_all_similar_lines_are_found(spark):
    draw, lines = random.Random(8), []
    for n in (5, 10, 20, 40) * 60:
        line = [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n)]
        changed = list(line)
        for i in draw.sample(range(n), n // 5):  # as many as may differ
            changed[i] = draw.choice(WORDS)
        lines += [line, changed]
    similar = {j for j, b in enumerate(lines) for a in lines[:j] if edit_distance(a, b) <= max(len(a), len(b)) / 5}
    found = {r.doc_id for r in repeated_lines(spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")).collect()}
    assert len(similar) >= 240 and found <= similar
    assert len(found) >= 0.9 * len(similar)


def test_words_of_every_document_are_counted(spark):
    texts = spark.range(50).selectExpr("struct(id, xxhash64(id) AS text_hash) AS id", "concat('one two\\nword', id) AS text")
    counts = word_counts(texts)
    assert counts.sum() == 150 and sorted(counts)[-2:] == [50, 50]


def test_only_the_result_and_links_stay_on_disk(spark):
    folder = Path(shared_dir(spark), "touchline", "repeated-lines")
    before = set(folder.glob("*"))
    removed = repeated_lines(spark.createDataFrame([(1, "one two three four five"), (2, "one two three four five")], "doc_id long, text string"))
    (run,) = set(folder.glob("*")) - before
    assert {path.name.split("-")[0] for path in run.iterdir()} == {"edges", "removed"}
    assert [(r.doc_id, r.lines) for r in removed.collect()] == [(2, [0])]


@pytest.mark.parametrize("most", [1 << 20, 3000])  # 3000: the large bucket is passed on before its part ends
def test_parts_keep_every_bucket_whole(most):
    n = 10_000
    drawn = np.repeat(np.arange(n, dtype=np.uint32)[:, None] * np.uint32(2654435761), BANDS, 1)
    drawn[:, 3], drawn[:, 5] = 7, drawn[np.arange(n) // 2 * 2, 5]  # one bucket of all lines, and one for every two
    lines = {
        "node": pa.array(np.arange(n)), "print": pa.array(np.zeros(n, np.int64)), "size": pa.array(np.full(n, 9, np.int32)),
        "marks": packed(drawn.ravel(), np.arange(n + 1) * BANDS),
    }
    parts = pa.Table.from_batches(_in_parts(3)(iter(pa.table(lines).to_batches(max_chunksize=500)))).sort_by("part")
    found = pa.Table.from_batches(_near_prints(3, 0.8, most)(iter(parts.to_batches(max_chunksize=4))))
    buckets = found.group_by("bucket").aggregate([("node", "list")])["node_list"].to_pylist()
    assert sorted(map(sorted, buckets)) == sorted([list(range(n)), *([i, i + 1] for i in range(0, n, 2))])


def test_only_documents_and_numbers_of_those_that_go_stay_on_disk(spark):
    folder = Path(shared_dir(spark), "touchline", "one-of-each-class")
    before = set(folder.glob("*"))
    text = " ".join(prose(random.Random(3), 30))
    kept = one_of_each_class(spark.createDataFrame([(1, text), (2, text), (3, "another one")], "doc_id long, text string"))
    (run,) = set(folder.glob("*")) - before
    assert {path.name for path in run.iterdir()} == {"numbered", "others"}
    assert sorted(r.text for r in kept.collect()) == sorted([text, "another one"])


def test_words_are_kept_only_of_texts_that_may_be_alike(spark, monkeypatch):
    rows, write = {}, Scratch.write

    def counted(self, df, name):
        out = write(self, df, name)
        rows[name] = out.where(" OR ".join(f"{c} IS NOT NULL" for c in ("words", "shingles") if c in df.columns) or "false").count()
        return out

    monkeypatch.setattr(Scratch, "write", counted)
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(12)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    assert [(r.doc_id, r.lines) for r in repeated_lines(docs).collect()] == [(200, [0])]
    assert one_of_each_class(docs).count() == 200
    assert 4 <= sum(rows.values()) < 20


def test_no_match_is_ruled_out(spark):
    rows, others = spark.range(3000).withColumnRenamed("id", "node"), spark.range(0, 3000, 3).withColumnRenamed("id", "node")
    found = {r.node: r.possible for r in with_possible_match(rows, others, ["node"], "possible").collect()}
    assert len(found) == 3000 and all(found[i] for i in range(0, 3000, 3))
    assert sum(found.values()) < 1050


def test_short_lines_and_scripts_without_spaces(spark):
    line = "这家图书馆每天早上九点开门晚上八点关门"
    rows = [(1, f"All rights reserved.\n{line}\n---\n"), (2, f"all rights reserved\n{line.replace('八', '七')}\n---\n"), (3, "all rights waived\n好"), (4, "好\n坏")]
    removed = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, tuple(sorted(r.lines))) for r in removed.collect()} == {(2, (0, 1)), (4, (0,))}


def test_large_groups_of_fuzzy_lines(spark):
    draw = random.Random(6)
    base = prose(draw, 25)
    rows = []
    for i in range(1300):  # more than two blocks of one bucket
        own = list(base)
        own[draw.randrange(25)] = f"word{i}x"
        rows.append((i, " ".join(own)))
    out = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert out.count() == len(rows) - 1 and out.where("doc_id = 0").count() == 0

"""Neighbours against a full comparison of all vectors, all made up."""

import math

import numpy as np

from touchline.llm.nearest_neighbours import learn_parts, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def all_compared(rows, queries, count):
    """(query, rank, id, score) from every pair."""
    known = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if i is not None and v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    for q in queries & known.keys():
        near = sorted((-float(known[q] @ known[i]), i) for i in known if i != q)[:count]
        yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(near, 1))


def test_small_tables_equal_a_full_comparison(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-3, 4, 4).astype(float).tolist(), "x") for i in range(150)]  # many ties and equal vectors
    rows += [(200 + i, [1.0, 2.0, 3.0, 3.0], "x") for i in range(60)]
    rows += [(300, None, "x"), (301, [], "x"), (302, [0.0] * 4, "x"), (303, [1.0, None, 1.0, 1.0], "x"), (304, [float("nan"), 1.0, 1.0, 1.0], "x")]
    rows += [(305, [float("inf"), 1.0, 1.0, 1.0], "x"), (306, [1.0, 2.0], "x"), (None, [1.0] * 4, "x"), rows[0], rows[205]]
    base = spark.createDataFrame(rows, SCHEMA)
    out = nearest_neighbours(base.where("vec_id % 5 = 0"), base, 7)
    assert out.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in out.collect()) == sorted(all_compared(rows, set(range(0, 400, 5)), 7))
    few = spark.createDataFrame(rows[:3], SCHEMA)
    assert nearest_neighbours(few, few, 7).count() == 6
    assert nearest_neighbours(base.limit(0), base.limit(0)).count() == 0
    assert nearest_neighbours(base.limit(0), base).count() == 0


def clustered(size, centres=40, width=16):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(centres, width))[np.arange(size) % centres] * 2 + draw.normal(size=(size, width)) * 0.5
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def test_parts_keep_neighbours_together():
    router, probes = learn_parts(clustered(3000).astype(float), 8, 0.95)
    sizes = np.bincount(router.parts(clustered(3000).astype(float), 1)[:, 0], minlength=8)
    assert probes <= 4 and sizes.max() <= 2 * 3000 / 8


def test_recall_with_learned_parts(spark):
    vectors = clustered(5000)
    base = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    out = nearest_neighbours(base.where("vec_id % 20 = 0"), base, 10, sample_rows=2000, part_rows=500).collect()
    near = vectors[::20].astype(float) @ vectors.T.astype(float)
    near[np.arange(250), np.arange(0, 5000, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, row in enumerate(np.argsort(-near, 1)[:, :10]) for i in row}
    assert len(out) == 2500 and len(want & {(r.query_id, r.vec_id) for r in out}) >= 0.9 * len(want)
    assert all(abs(r.score - near[r.query_id // 20, r.vec_id]) < 1e-12 for r in out)

import math

import numpy as np
import pytest

from cairn.llm import topk


def plain_top_k(rows, queries, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(set(queries) & set(whole)):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[c])), c) for c in whole if c != q)[:k]
        out += [(q, rank, c, -s) for rank, (s, c) in enumerate(scores, 1)]
    return out


@pytest.mark.parametrize("clustered", [True, False])
def test_same_as_comparing_all(spark, monkeypatch, clustered):
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 500)
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8)) * (3 if clustered else 0)
    vectors = (centres[rng.integers(0, 6, 1500)] + rng.normal(size=(1500, 8)) * 0.3).astype(np.float32)
    vectors[200:500] = vectors[200]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2100, [None] * 8), (2200, [math.nan] * 8), (2300, [math.inf] * 8), (2400, [0.0] * 8)]
    data = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, part string")
    got = topk.top_k(data, data.filter("vec_id % 50 = 0"), k=10)
    assert sorted(map(tuple, got.collect())) == plain_top_k(rows, range(0, 2500, 50), 10)


def test_few_and_no_vectors(spark):
    data = spark.createDataFrame([(0, [1.0]), (1, [2.0, 5.0]), (1, [2.0, 5.0]), (None, [1.0])], "vec_id long, embedding array<float>")
    got = topk.top_k(data, data.filter("vec_id = 0"), k=10)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2 * 1024**2), (0, 2, 1, 2 * 1024**2)]
    assert topk.top_k(data.limit(0), data, k=3).count() == topk.top_k(data, data.limit(0), k=3).count() == 0


def test_query_rows_with_one_id_are_searched_apart(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 10)
    rows = [(i, [float(i % 7), float(i)]) for i in range(40)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = spark.createDataFrame([rows[3], rows[3], (3, [1.0, -1.0]), rows[5]], data.schema)
    want = plain_top_k(rows, [3, 5], 4) + plain_top_k(rows, [3], 4)
    # The third query has the id of the first, but another vector.
    scores = sorted(((1024**2 * int(v[0] - v[1]), -i) for i, v in rows if i != 3), reverse=True)[:4]
    want += [(3, rank, -i, score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, topk.top_k(data, asked, k=4).collect())) == sorted(want)


def test_covering_radii_hold():
    points = np.random.default_rng(1).normal(size=(2000, 5))
    open_nodes, rows = [topk.cover_tree(points, leaf=20)], []
    while open_nodes:
        node = open_nodes.pop()
        assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-9
        rows += [] if node.children else node.rows.tolist()
        open_nodes += node.children
    assert sorted(rows) == list(range(2000))


def test_most_blocks_are_never_sent_where_vectors_cluster(monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 100)
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(30, 16)) * 1000
    points = np.vstack([middles[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 16)) * 20, rng.normal(size=(20, 16)) * 3000]).round()
    centres = topk.region_centres(points[::3], 40)
    cell, away = topk.place(points, centres)
    held = np.unique(cell)
    cells = topk.Cells(centres, held, np.array([away[cell == c].max() for c in held]), np.array([(cell == c).sum() for c in held]))
    queries = points[:6000:50]
    scores = queries @ points.T
    bars = np.sort(scores, axis=1)[:, -10]
    sent = cells.worthwhile(queries, bars)
    assert sum(map(len, sent)) < 0.3 * len(queries) * cells.blocks.sum()
    block_cells = np.repeat(held, cells.blocks)
    for row, bar, blocks in zip(scores, bars, sent):
        assert set(cell[row >= bar]) <= set(block_cells[blocks])


def test_vectors_of_unequal_length_count_as_filled_up(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 20)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, rng.integers(0, 6))]) for i in range(150)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    filled = [(i, v + [0.0] * (6 - len(v))) for i, v in rows]
    assert sorted(map(tuple, topk.top_k(data, data.filter("vec_id < 20"), k=5).collect())) == plain_top_k(filled, range(20), 5)

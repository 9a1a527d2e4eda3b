"""Vector searches against brute force, and chat rendering on made-up conversations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftlens.llm.chat import render_conversations
from liftlens.llm.exact_search import highest_products
from liftlens.llm.near_search import Curves, hilbert_keys, met_before, near_neighbours

QUERY = "vec_id % 20 = 0"
ODD = [(5000, None), (5020, [0.0] * 8), (5040, [1.0, None] + [0.0] * 6), (5060, [float("nan")] * 8), (5080, []), (5100, [1.0])]


def _vectors(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(400, 8)).astype(np.float32)
    points[50:90] = points[50]  # A large group of equal vectors.
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    repeated = [r for r in rows if r[0] % 7 == 1 for _ in range(12)]  # More rows of one id than a query has results.
    frame = spark.createDataFrame(rows + repeated + ODD, "vec_id long, embedding array<float>")
    return points.astype(float), frame


def test_hilbert_neighbours_touch():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(grid, 3)
    assert len(set(keys.tolist())) == 512
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_near_neighbours_are_found(spark):
    points, frame = _vectors(spark)
    rows = near_neighbours(frame, F.expr(QUERY)).collect()
    hits = 0
    for q in range(0, 400, 20):
        away = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(400), away)) if i != q][:10]
        mine = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(abs(r.score - away[r.vec_id]) < 1e-12 for r in mine)
        hits += len(set(order) & {r.vec_id for r in mine})
    assert hits >= 0.9 * 200 and {r.query_id for r in rows} == set(range(0, 400, 20))


@pytest.mark.parametrize("count", [2, 11, 40, 95])
def test_small_tables_give_every_query_all_its_results(spark, count):
    points = np.random.default_rng(count).normal(size=(count, 6))
    frame = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    for search in (near_neighbours, highest_products):
        found = search(frame, F.expr("vec_id % 3 = 0")).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == {i: min(10, count - 1) for i in range(0, count, 3)}


def test_fewer_pairs_are_scored_than_there_are(spark):
    points = np.random.default_rng(8).normal(size=(1500, 24))
    places = np.array(Curves(points, 40).ranges(points))[0]
    queries, scored = places[::50], 0
    for query in queries:
        seen = np.concatenate([np.maximum(query - 2, 0), np.minimum(query + 2, 39)])
        for curve in range(places.shape[1]):
            here = np.abs(places[:, curve] - query[curve]) <= 2
            scored += int((here & ~met_before(curve, places, seen)).sum())
    assert scored == int((np.abs(places[None] - queries[:, None]) <= 2).any(axis=2).sum()) < 0.9 * len(points) * len(queries)


def test_highest_products_are_exact(spark):
    points, frame = _vectors(spark)
    whole = np.floor(points * 1024).astype(int)
    rows = highest_products(frame.where("vec_id != 5020"), F.expr(QUERY)).collect()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        mine = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        assert [(r.vec_id, r.score) for r in mine] == [(i, scores[i]) for i in order]


def test_searches_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_neighbours(empty, F.expr(QUERY)).count() == highest_products(empty, F.expr(QUERY)).count() == 0


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # These turns are made up for the test.
    talk = [("user", "hello"), ("assistant", "hi"), ("user", None), (None, "bye")]
    rows = [(c, i, r, t) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i, (r, t) in enumerate(talk[:n])]
    rows += [(5, 0, "user", "hello"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("said", F.lit(1))
    got = {r.conv_id: r for r in render_conversations(turns).collect()}
    assert set(got) == {2, 5} and (got[2].n_turns, got[2].n_copies, got[5].n_turns) == (4, 2, 2)
    assert got[5].text == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert render_conversations(turns.limit(0)).count() == 0

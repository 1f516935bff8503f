"""Vector search and hard negatives against plain comparisons of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermatch.llm import vectors
from ledgermatch.llm.hard_negatives import cluster_centres, mine_hard_negatives, walk
from ledgermatch.llm.nearest import search
from ledgermatch.llm.vectors import Best

SCHEMA = "vec_id long, embedding array<float>, label int, _shard string, v int"


def made_up_vectors() -> list[tuple]:
    """Vectors around a few directions, with ties, copies and odd rows."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(400):
        near = centres[i % 4]
        rows.append((i, [c + rng.gauss(0, 0.4) for c in near], i % 3))
    rows += [(400 + i, rows[50][1], i % 3) for i in range(60)]
    rows += [(500, None, 1), (550, [1.0, None], 1), (600, [math.nan] * 8, 1), (650, [math.inf] * 8, 1), (700, [0.0] * 8, 1)]
    rows += [(750, [1.0, 2.0], 2), (800, [], 0), (850, [1e30] * 8, 1), (None, centres[0], 1), (900, centres[1], None), rows[3]]
    return [(*row, "x", 1) for row in rows]


def quantized(row: tuple) -> list[int] | None:
    if row[0] is None or row[1] is None or not all(x is not None and math.isfinite(x) for x in row[1]):
        return None
    whole = [max(-(2**19), min(2**19, math.floor(256 * float(np.float32(x))))) for x in row[1]]
    return whole + [0] * (8 - len(whole))


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up_vectors(), SCHEMA).repartition(3).cache()


@pytest.fixture(params=["one tile", "many tiles"])
def tile_size(request, monkeypatch):
    if request.param == "many tiles":
        monkeypatch.setattr(vectors, "TILE_BYTES", 8 * 8 * 9)
        monkeypatch.setattr(vectors, "FAN_IN", 3)


def dot(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


def test_search_finds_what_a_plain_comparison_finds(table, tile_size):
    usable = [(r[0], q) for r in made_up_vectors() if (q := quantized(r)) is not None]
    want = set()
    for query, v in usable:
        if query % 50 == 0:
            best = sorted((-dot(v, w), i) for i, w in usable if i != query)[:5]
            want |= {(query, n, i, -loss) for n, (loss, i) in enumerate(best, 1)}
    got = [tuple(r) for r in search(table, F.col("vec_id") % 50 == 0, 5).collect()]
    assert len(got) == len(want) and set(got) == want


def test_hard_negatives_are_those_of_a_plain_comparison(table, tile_size):
    usable = [(r[0], r[2], q) for r in made_up_vectors() if (q := quantized(r)) is not None and r[2] is not None]
    want = []
    for anchor, label, v in usable:
        if anchor % 50 == 0:
            scored = sorted((-dot(v, w), i, other) for i, other, w in usable if i != anchor)
            for loss, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [s for s in scored if s[2] != label and 50 * -loss <= 100 * -s[0] <= 95 * -loss][:3]
                want += [(anchor, positive, n, i, -loss, -less) for n, (less, i, _) in enumerate(fits, 1)]
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()]
    assert want and sorted(got) == sorted(want)


def test_empty_tables_and_single_rows_have_no_result(spark):
    for rows in ([], [(50, [1.0], 1, "x", 1)], [(1, [1.0], 1, "x", 1)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert search(table, F.col("vec_id") % 50 == 0, 5).count() == 0
        assert mine_hard_negatives(table, F.col("vec_id") % 50 == 0).count() == 0


def test_walks_end_early_where_directions_differ():
    rng = np.random.default_rng(3)
    middles = np.eye(16)[:8] * 200
    rows = np.round(np.repeat(middles, 2000, axis=0) + rng.normal(0, 8, (16000, 16)))
    anchors = rows[::400]
    best = Best(len(anchors), 5)

    def read(members, part, scores):
        hit, row = np.nonzero(scores >= best.needed[members][:, None])
        best.add(members[hit], scores[hit, row], part[row])

    computed = walk(anchors, rows, cluster_centres(anchors), lambda members: best.needed[members], read)
    assert computed < len(anchors) * len(rows) / 3
    scores = anchors @ rows.T
    assert (np.sort(-best.loss.reshape(-1, 5), axis=1) == np.sort(scores, axis=1)[:, -5:]).all()

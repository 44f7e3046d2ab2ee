"""Hard negatives against scoring every pair, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id int, rank string"


def expected(rows, anchors, positives=5, negatives=3):
    whole = {i: (np.array([math.floor(256 * np.float64(np.float32(x))) for x in v]), label) for i, v, label in rows}
    out = []
    for a in anchors:
        if a not in whole:
            continue
        vector, label = whole[a]
        scored = sorted((-int(v @ vector), i) for i, (v, _) in whole.items() if i != a and len(v) == len(vector))
        for p, positive in [x for x in scored if whole[x[1]][1] == label][:positives]:
            inside = [(s, i) for s, i in scored if whole[i][1] != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def vectors(count, size, seed):
    """Few values per component, so that scores tie; a third of the rows are copies of one vector."""
    rng = np.random.default_rng(seed)
    rows = [(i, (rng.integers(-3, 4, size) / 8 + 0.01).tolist(), int(rng.integers(0, 4))) for i in range(count)]
    return [(i, rows[0][1], label) if i % 3 == 0 else (i, v, label) for i, v, label in rows]


@pytest.mark.parametrize("blocks", [{}, {"rows_per_block": 7, "anchors_per_block": 3}])
def test_equals_scoring_every_pair(spark, blocks):
    rows = vectors(240, 6, 1) + [(i, [0.5, -0.25], i % 2) for i in range(1000, 1010)] + [(2000, [0.0] * 6, 1), (2001, [-1.0] * 6, 77)]
    odd = [  # none of these takes part
        (3000, None, 1), (3001, [], 1), (3002, [0.9] * 5 + [None], 1), (3003, [0.9] * 5 + [float("nan")], 1),
        (3004, [0.9] * 5 + [float("inf")], 2), (3005, [0.9] * 6, None), (None, [0.9] * 6, 1),
    ]
    table = spark.createDataFrame([(*r, 5, "x") for r in rows + odd + rows[:30]], SCHEMA).repartition(5)
    anchors = table.where((F.col("vec_id") % 10 == 0) | F.col("vec_id").isNull())
    found = sorted(map(tuple, mine_hard_negatives(table, anchors, **blocks).collect()))
    assert found == expected(rows, [i for i, *_ in rows if i % 10 == 0]) and len(found) > 100


def test_empty_tables_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 1, 1, "")], SCHEMA)
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert mine_hard_negatives(table, table).count() == 0


def test_reading_stops_early_when_nothing_better_can_follow():
    vectors = np.random.default_rng(2).integers(0, 10, (20_000, 2)).astype(np.float64)
    vectors[:5] = 1000
    lists = SortedLists(vectors)
    lists.vectors = Counting(vectors)
    best, scores = next(iter(lists.best(np.ones(2), np.arange(20_000), np.ones(20_000, bool), np.array([-np.inf]), np.array([np.inf]), 3)))
    assert best.tolist() == [0, 1, 2] and scores.tolist() == [2000] * 3 and lists.vectors.read < 200


class Counting:
    """Counts the rows scored."""

    def __init__(self, vectors):
        self.rows, self.read = vectors, 0

    def __len__(self):
        return len(self.rows)

    def __getitem__(self, at):
        self.read += len(at) if isinstance(at, np.ndarray) else 0
        return self.rows[at]

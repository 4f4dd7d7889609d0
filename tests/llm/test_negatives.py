"""Hard negatives against sorting all pairs in plain Python, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpulse.llm import negatives

ITEMS = "vec_id bigint, embedding array<float>, label int, vector string, anchor string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 3, 7), (70, 64, 130), (129, 65, 67), (0, 4, 3)])
@pytest.mark.parametrize("most", [300, 1 << 27])
def test_product_is_exact(shape, most):
    r = np.random.default_rng(1)
    a, b = r.integers(-most, most, shape[:2]), r.integers(-most, most, shape[1:])
    assert (negatives.product(a, b) == a @ b).all()


def expected(rows, anchors):
    items = {}
    for id_, vector, label, *_ in rows:
        if None not in (id_, vector, label) and all(x is not None and abs(x) < 2**19 for x in vector):
            items[id_] = min(items.get(id_, (label, vector)), (label, vector))
    whole = {i: np.pad(np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), (0, 8 - len(v))) for i, (_, v) in items.items()}
    out = []
    for anchor in filter(anchors, items):
        scored = sorted((-int(whole[anchor] @ whole[i]), i) for i in items if i != anchor)
        same = [s for s in scored if items[s[1]][0] == items[anchor][0]]
        for goal, positive in same[:5]:
            near = [s for s in scored if items[s[1]][0] != items[anchor][0] and -50 * goal <= -100 * s[0] <= -95 * goal]
            out += [(anchor, positive, rank, i, -goal, -score) for rank, (score, i) in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize(("anchors", "tile"), [(4096, 2048), (7, 16)])
def test_equals_sorting_all_pairs(spark, monkeypatch, anchors, tile):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    r = np.random.default_rng(2)
    rows = [(i, [float(x) for x in r.integers(-2, 6, 8) / 8], i % 3, "x", "y") for i in range(200)]
    # Ties, repeated rows and ids, short and empty vectors, and rows that take no part.
    rows += [rows[5], rows[10], (300, rows[7][1], 1, None, None), (301, rows[7][1], 2, None, None), (10, [1.0] * 8, 0, "", "")]
    rows += [(310, [0.5, 0.5], 1, "", ""), (320, [], 1, "", ""), (None, [1.0] * 8, 1, "", ""), (330, None, 1, "", "")]
    rows += [(340, [1.0, None], 1, "", ""), (350, [float("nan")], 1, "", ""), (360, [float("inf")], 1, "", ""), (370, [1.0], None, "", "")]
    rows += [(380, [1e30] * 8, 1, "", ""), (-10, [0.7] * 8, 1, "", "")]
    monkeypatch.setattr(negatives, "TILE", tile)
    items = spark.createDataFrame(rows, ITEMS).repartition(3)
    found = negatives.hard_negatives(items, F.col("vec_id") % 10 == 0)
    valid = [row for row in rows if row[1] is None or all(x is None or np.isfinite(x) for x in row[1])]
    assert sorted(map(tuple, found.collect())) == expected(valid, lambda i: i % 10 == 0)


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], ITEMS), F.col("vec_id") % 50 == 0).collect() == []

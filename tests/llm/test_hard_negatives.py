import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.llm.hard_negatives import inner_products, mine, pack_planes, subset_sums


@pytest.mark.parametrize("width", [1, 8, 13, 64])
def test_lookups_give_the_inner_product(width):
    rng = np.random.default_rng(width)
    values, anchors = rng.integers(-300, 300, (50, width)), rng.integers(-300, 300, (7, width))
    scores = inner_products(pack_planes(values, 10), subset_sums(anchors))
    assert (scores == values @ anchors.T).all()


def brute(rows, positives=5, negatives=10):
    usable = {}
    for i, v, label in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        own = (label, [math.floor(256 * x) for x in v])
        usable[i] = min(usable.get(i, own), own)
    out = []
    for a, (label, v) in usable.items():
        if a % 10:
            continue
        scored = [(-sum(x * y for x, y in zip(v, w)), i, l) for i, (l, w) in usable.items() if i != a and len(w) == len(v)]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, positive, r, i, -p, -s) for r, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("chunk", [4, 1000])
def test_equal_to_brute_force(spark, chunk):
    # Made-up vectors: three clusters, many exact copies, bad components and another length.
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 11))
    rows = [(i, (centres[i % 3] + rng.normal(size=11)).tolist(), int(rng.integers(4))) for i in range(300)]
    rows += [(i, [0.5] * 11, i % 3) for i in range(300, 360)]
    rows += [(360, None, 1), (370, [math.nan] * 11, 1), (380, [math.inf] * 11, 1), (390, [None] * 11, 1), (400, [0.0] * 11, 1)]
    rows += [(410 + i, [float(i), 2.5], i % 2) for i in range(20)] + [(0, rows[0][1], rows[0][2]), (10, [9.0] * 11, 3)]
    rows += [(430, [1.0] * 11, None), (None, [1.0] * 11, 1), (440, [], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, vector array<double>, label int, planes string").repartition(5)
    got = sorted(tuple(r) for r in mine(df, F.col("id") % 10 == 0, chunk_anchors=chunk).collect())
    assert got == brute(rows)
    assert len(got) > 500


def test_no_anchors(spark):
    df = spark.createDataFrame([(1, [1.0], 1)], "id long, vector array<float>, label int")
    assert mine(df, F.col("id") == 0).count() == 0
    assert mine(df.limit(0), F.col("id") == 0).count() == 0

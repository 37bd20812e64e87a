"""Hard negatives against a plain search over all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from agora.llm import negatives


def plain_negatives(rows, every, scale=256):
    """Score every anchor with every row."""
    kept = [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, a in sorted(kept, key=lambda r: r[1:]):
        if anchor % every or any(o[0] == anchor for o in out):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=False)), i, label) for i, label, v in kept)
        near = [(-s, i) for s, i, label in scored if label == own and i != anchor][:5]
        far = [(-s, i) for s, i, label in scored if label != own]
        found = [(anchor, p, n + 1, i, ps, s) for ps, p in near for n, (s, i) in enumerate([x for x in far if 80 * ps <= 100 * x[0] <= 100 * ps][:5])]
        out.append((anchor, found))
    return sorted(r for _, found in out for r in found)


def made_up_vectors():
    """Vectors around a few centres that labels share, of several lengths, with copies and odd rows."""
    draw = random.Random(5)
    centres = [[draw.gauss(0, 0.3) for _ in range(12)] for _ in range(6)]
    rows = []
    for i in range(3000):
        centre, size = centres[i % 6], draw.choice([1.0, 1.0, 0.5, 0.2])
        rows.append((i, [float(int(1000 * size * (c + draw.gauss(0, 0.05)))) / 1000 for c in centre], draw.randrange(4)))
    rows += [(3000 + i, rows[10][1], i % 3) for i in range(50)]
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [0.0] * 12, [1.0], [0.1] * 15, [-0.3] * 12]
    rows += [(4000 + 10 * i, v, 1) for i, v in enumerate(odd)]
    return [*rows, (4200, [0.2] * 12, None), (4300, [0.2] * 12, 3), (5000, [0.3] * 12, 2)]


@pytest.mark.parametrize("sizes", [{}, {"BUCKET": 64}, {"SHARE_ROWS": 400, "SHARE_ANCHORS": 100, "BUCKET": 100, "NARROW": 1.0}, {"NARROW": 0.0}])
def test_all_hard_negatives_are_found(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(negatives, name, value)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("share", F.lit(1)).withColumn("score", F.lit("x"))
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)


def test_an_empty_table_has_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(table, F.col("vec_id") > 0).count() == 0

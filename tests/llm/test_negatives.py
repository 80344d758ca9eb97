"""Hard negatives against a brute-force version. All vectors here are made up."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from loyalflow.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, count=5, top=10):
    good = [(i, [math.floor(256 * x) for x in v], l) for i, v, l, _ in rows if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, av, al in good:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(av, v)), i, l) for i, v, l in good if i != a)
        for p, positive, _ in [s for s in scored if s[2] == al][:count]:
            window = [(-n, i) for n, i, l in scored if l != al and 30 * -p <= 100 * -n <= 90 * -p][:top]
            out |= {(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(window, 1)}
    return out


def test_negatives_match_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    vector = lambda: [float(np.float32(rng.gauss(0, 0.3))) for _ in range(6)]
    rows = [(i, vector(), rng.randrange(3), "clash") for i in range(400)]
    rows += [(400 + i, rows[i % 7][1], i % 3, "clash") for i in range(60)]  # many copies: equal scores
    rows += [(500, [0.0] * 6, 1, ""), (501, None, 1, ""), (502, [1.0, None] + [0.0] * 4, 1, ""), (503, [math.nan] + [0.0] * 5, 1, ""), (510, [math.inf] * 6, 1, ""), (504, vector(), None, ""), (None, vector(), 1, ""), (505, [0.5, 0.5], 1, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    want = brute_force(rows)
    assert len(want) > 1000 and any(r[4] == 0 for r in want)
    for share in (negatives.SHARED_BYTES, 1):  # all anchors at once; one block at a time
        monkeypatch.setattr(negatives, "SHARED_BYTES", share)
        got = negatives.hard_negatives(vectors.repartition(3), F.col("vec_id") % 10 == 0).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want
    repeated = negatives.hard_negatives(vectors.union(vectors), F.col("vec_id") % 10 == 0).collect()
    assert len(repeated) == len(want) and set(map(tuple, repeated)) == want
    assert negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_products_are_exact_at_any_size():
    rng = np.random.default_rng(1)
    for scale in (2, 2**9, 2**25, 2**29):
        a, b = (np.floor(rng.normal(size=(5, 8)) * scale) for _ in range(2))
        exact = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
        assert negatives.products(a, b).astype(np.int64).tolist() == exact
    assert negatives.products(np.full((1, 2), 2.0**62), np.full((1, 2), 2.0**62)).tolist() == [[2**63 - 1]]

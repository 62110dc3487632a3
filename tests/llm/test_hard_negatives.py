"""Hard negatives against a plain search of all pairs."""

import math

import numpy as np

from keyspan.llm import hard_negatives as H


def plain(rows, step):
    """All hard negatives of the anchors whose id is a multiple of ``step``."""
    use = {}
    for i, label, x in rows:
        if None not in (i, label, x) and len(x) and all(v is not None and math.isfinite(v) for v in x):
            use[i] = min(use.get(i, (label, x)), (label, x))
    use = [(i, label, [math.floor(256 * v) for v in x]) for i, (label, x) in use.items()]
    out = []
    for i, label, x in use:
        if i % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), j, other) for j, other, y in use if j != i and len(y) == len(x))
        for p, j, other in [s for s in scored if s[2] == label][:5]:
            within = [(-n, k) for n, k, o in scored if o != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(i, j, r, k, -p, n) for r, (n, k) in enumerate(within, 1)]
    return sorted(out)


def made_up(seed, n, length=6, labels=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, length))
    x = centres[rng.integers(0, 5, n)] + rng.normal(size=(n, length)) * rng.choice([0.05, 1], n)[:, None]
    return [(i, int(rng.integers(0, labels)), v.tolist()) for i, v in enumerate(x * rng.choice([0.1, 1, 9], n)[:, None])]


def found(spark, rows, step):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    return sorted(tuple(r) for r in H.hard_negatives(df, df.vec_id % step == 0).collect())


def test_equal_to_all_pairs(spark, monkeypatch):
    """Small shards and blocks, so that many of each take part; a third of the rows are copies of one vector."""
    for name, size in (("SHARD_VECTORS", 150), ("SHARD_ANCHORS", 20), ("ANCHORS_AT_ONCE", 7), ("BLOCK", 8)):
        monkeypatch.setattr(H, name, size)
    rows = made_up(1, 400)
    rows += [(i, i % 3, rows[10][2]) for i in range(400, 600)]
    assert found(spark, rows, 10) == plain(rows, 10)


def test_odd_rows(spark):
    rows = made_up(2, 60)
    rows += rows[:9] + made_up(3, 9)
    rows += [(100, None, [1.0] * 6), (None, 1, [1.0] * 6), (101, 1, None), (102, 1, []), (103, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]),
             (104, 1, [math.nan] * 6), (105, 2, [math.inf] * 6), (110, 1, [0.0] * 6), (111, 1, [0.0] * 6), (112, 2, [0.0] * 6)]
    rows += [(120 + i, i % 2, [1.0 + i, -0.5]) for i in range(12)] + [(140 + i, i % 2, [1e6 * i, 5e6]) for i in range(9)]
    assert found(spark, rows, 5) == plain(rows, 5)
    assert found(spark, [r for r in rows if r[0] == 100], 5) == []


def test_bounds_hold_every_score():
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(300, 5)) * rng.choice([0, 1, 40, 3000], 300)[:, None]).astype(np.int64)
    norms = np.linalg.norm(x, axis=1)
    way = np.linalg.qr(rng.normal(size=(5, 5)))[0][:3]
    angles = np.arccos(np.clip(x @ way.T / np.maximum(norms, 1)[:, None], -1, 1)).astype(np.float32).astype(float)
    side = H.Side(np.arange(300), np.zeros(300), norms, angles, x)
    starts = np.arange(0, 300, 4)
    low, high = H.score_bounds(side, side, starts)
    scores = x @ x.T
    assert (np.minimum.reduceat(scores, starts, axis=1) >= low).all() and (np.maximum.reduceat(scores, starts, axis=1) <= high).all()
    assert (low > -norms.max() ** 2).mean() > 0.5

from __future__ import annotations

import numpy as np

from almanac.operators.correlation import pairwise_correlations


def test_every_pair_meets_once_across_blocks(spark):
    random = np.random.default_rng(3)
    series = {}
    for n in range(40):
        periods = sorted(random.choice(30, size=int(random.integers(1, 25)), replace=False).tolist())
        scale = 10.0 ** int(random.integers(-3, 12))
        series[n * 7 - 50] = {p: 0.1 if n % 5 == 0 else scale + float(random.normal()) for p in periods}
    series[500] = {0: 1e9, **{p: 0.5 + p / 1e3 for p in range(1, 30)}}  # varies little but in one period
    expected = {}
    for a in series:
        for b in series:
            both = sorted(series[a].keys() & series[b].keys())
            if a < b and len(both) >= 2:
                x, y = (np.array([series[s][p] for p in both]) for s in (a, b))
                varies = x.min() < x.max() and y.min() < y.max()
                expected[a, b] = (len(both), np.corrcoef(x, y)[0, 1] if varies else None)
    rows = spark.createDataFrame([(s, p, v) for s, points in series.items() for p, v in points.items()], "id long, period int, value double")
    for block in (6, 1000):
        found = pairwise_correlations(rows, block)
        assert found.rdd.getNumPartitions() == (28 if block == 6 else 1)
        found = {(r.a, r.b): (r.periods, r.correlation) for r in found.collect()}
        assert found.keys() == expected.keys()
        for pair, (periods, value) in expected.items():
            assert found[pair][0] == periods
            assert (found[pair][1] is None) == (value is None), pair
            assert value is None or abs(found[pair][1] - value) < 1e-6, pair

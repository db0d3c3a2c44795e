"""Exact ranks found by narrowing, and the summaries built on them, against sorted lists."""

import math
import random
import statistics

from gridlens.operators import distribution as D


def columns():
    random.seed(7)
    return {
        "spread": [random.uniform(-1e6, 1e6) for _ in range(3000)],
        "tied": [random.choice([0.0, 0.0, 0.0, 1.5, 2.0]) for _ in range(2990)] + [None] * 10,
        "outlier": [random.random() for _ in range(2998)] + [1e300, -1e300],
        "dense": [1.0 + k * 2.0**-52 for k in range(1500)] * 2,
        "one": [4.0] + [None] * 2999,
        "empty": [None] * 3000,
    }


def frame(spark):
    data = columns()
    rows = list(zip(*data.values()))
    random.shuffle(rows)
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in data)).repartition(4), data


def test_every_rank_is_exact(spark):
    df, data = frame(spark)
    wanted = {c: [k for k in (1, 2, 750, 751, 1500, 1501, 2249, 2999, 3000) if k <= sum(v is not None for v in values)] for c, values in data.items()}
    values = {c: sorted(v for v in values if v is not None) for c, values in data.items()}
    assert D.order_statistics(df, wanted) == {(c, k): values[c][k - 1] for c, ks in wanted.items() for k in ks}


def test_quartiles_hinges_and_whiskers(spark):
    df, data = frame(spark)
    codes = ["spread", "tied", "one", "empty"]
    quartiles = {r["code"]: (r["n"], r["n_missing"], r["q1"], r["median"], r["q3"]) for r in D.describe(df, codes).collect()}
    boxes = {r["code"]: r for r in D.boxplot(df, codes).collect()}
    for c in codes:
        v = sorted(x for x in data[c] if x is not None)
        if not v:
            assert quartiles[c] == (3000, 3000, None, None, None) and boxes[c]["n"] == 0 and boxes[c]["median"] is None
            continue
        exact = statistics.quantiles(v, n=4, method="inclusive") if len(v) > 1 else v * 3
        assert quartiles[c][:2] == (3000, 3000 - len(v))
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) for a, b in zip(quartiles[c][2:], exact))
        # Tukey's hinges: the medians of the lower and upper half, each with the middle value.
        half = (len(v) + 1) // 2
        low, high = statistics.median(v[:half]), statistics.median(v[-half:])
        near = [x for x in v if low - 1.5 * (high - low) <= x <= high + 1.5 * (high - low)]
        box = boxes[c]
        assert (box["lower_hinge"], box["median"], box["upper_hinge"]) == (low, statistics.median(v), high)
        assert (box["lower_whisker"], box["upper_whisker"], box["n_out"]) == (near[0], near[-1], len(v) - len(near))

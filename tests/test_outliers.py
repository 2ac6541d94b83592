"""Features that stand out, against counting every benign value for every sample. All values are made up for the test."""

import math
import random
from statistics import median

import pytest

from flowlens.operators.outliers import unusual_features

FEATURES = ["tied", "smooth", "empty"]
SCHEMA = "tied double, smooth double, empty double"


@pytest.fixture(scope="module")
def benign():
    draw = random.Random(5)
    rows = [(float(draw.choice([0, 0, 0, 1, 2])), draw.gauss(0, 1), None) for _ in range(500)]
    return rows + [(-0.0, math.nan, math.inf), (None, -math.inf, math.nan), (-7.0, -9.0, None), (9.0, None, None)]


@pytest.fixture(scope="module")
def samples(benign):
    smooth = sorted(v for _, v, _ in benign if v is not None and math.isfinite(v))
    tied = [-8.0, -7.0, -0.0, 0.0, 1.0, 8.5, 9.0, 10.0]
    return [(i, tied[i % 8], value, 1.0) for i, value in enumerate(smooth[:8] + smooth[-8:] + [-20.0, 20.0, 0.0, 20.0])]


def expected(samples, benign):
    found = set()
    for key, *cells in samples:
        for i, value in enumerate(cells):
            known = [row[i] for row in benign if row[i] is not None and math.isfinite(row[i])]
            low, high = sum(v <= value for v in known), sum(v >= value for v in known)
            if known and min(low, high) * 100 < len(known):
                found.add((key, FEATURES[i], value, "low" if low < high else "high", min(low, high) / len(known), median(known)))
    return found


def test_unusual_features_equal_a_count_of_all_values(spark, samples, benign):
    mine = spark.createDataFrame(samples, f"id long, {SCHEMA}")
    training = spark.createDataFrame(benign, SCHEMA)
    want = expected(samples, benign)
    assert {(f, side) for _, f, _, side, *_ in want} == {(f, side) for f in FEATURES[:2] for side in ("low", "high")}
    once = [tuple(r) for r in unusual_features(mine, training, "id", FEATURES).collect()]
    assert len(once) == len(want) and set(once) == want
    twice = unusual_features(mine, training.unionByName(training), "id", FEATURES).collect()
    assert {tuple(r) for r in twice} == want


def test_no_samples_or_no_benign_rows_give_nothing(spark, samples, benign):
    mine, training = spark.createDataFrame(samples, f"id long, {SCHEMA}"), spark.createDataFrame(benign, SCHEMA)
    assert unusual_features(mine.limit(0), training, "id", FEATURES).isEmpty()
    assert unusual_features(mine, training.limit(0), "id", FEATURES).isEmpty()

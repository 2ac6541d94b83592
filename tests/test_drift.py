"""Feature drift against a sorted comparison in numpy, and detectors scored on attacks they never saw. All values are made up for the test."""

import numpy as np
import pytest

from flowlens.operators.drift import feature_drift
from flowlens.plans.training import unseen_attacks


def distance(a, b):
    at = np.concatenate([a, b])
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


def test_drift_equals_sorted_comparison(spark):
    random = np.random.default_rng(1)
    live = {"tied": random.integers(0, 6, 501).astype(float), "smooth": random.normal(0, 1, 501), "apart": random.random(501), "empty": np.full(501, np.nan)}
    training = {"tied": random.integers(1, 9, 800).astype(float), "smooth": random.normal(0.3, 2, 800), "apart": random.random(800) + 5, "empty": random.random(800)}
    table = lambda side: spark.createDataFrame([tuple(map(float, row)) for row in zip(*side.values())] + [(float("inf"), None, float("nan"), None)],
                                               "tied double, smooth double, apart double, empty double")
    first, second = table(live), table(training)
    found = {r.feature: r for r in feature_drift(first, second, list(live)).collect()}
    for name in ("tied", "smooth", "apart"):
        a, b = live[name].round(6), training[name].round(6)
        assert tuple(found[name])[1:] == pytest.approx((501, 800, np.median(a), np.median(b), distance(a, b)), abs=1e-12)
    assert found["apart"].distance == 1.0
    assert (found["empty"].live_values, found["empty"].live_median, found["empty"].distance) == (0, None, None)
    repeated = {r.feature: r for r in feature_drift(first, second.unionByName(second), list(live)).collect()}
    assert all(repeated[n].distance == pytest.approx(found[n].distance) and repeated[n].training_median == found[n].training_median for n in ("tied", "smooth"))
    assert {r.distance for r in feature_drift(first, first, ["tied", "smooth", "apart"]).collect()} == {0.0}
    assert {r.live_values for r in feature_drift(first.limit(0), second.limit(0), list(live)).collect()} == {0}


def test_an_attack_type_is_scored_without_having_been_seen(spark):
    """"odd" looks benign but for one column that no other type uses: only its own rows could teach the detector to catch it."""
    rows = [(" benign", str(k), "1", "0") for k in range(50)] + [("Syn", str(k), "9", "0") for k in range(40)]
    rows += [("syn ", str(k), "9", "0") for k in range(40)] + [("UDP", str(k), "8.5", "0") for k in range(30)] + [("odd", str(k), "1", "7") for k in range(20)]
    rows += [(None, "1", "9", "0"), (" ", "1", "9", "0")]
    table = spark.createDataFrame(rows, "label string, a string, b string, c string")
    found = {r.attack_type: r for r in unseen_attacks(table).collect()}
    assert {t: (r.attack_rows, r.detected, r.benign_rows, r.false_alarms) for t, r in found.items()} == {
        "SYN": (40, 40, 10, 0), "UDP": (30, 30, 10, 0), "ODD": (20, 0, 10, 0)}
    assert unseen_attacks(table.where("label like '%benign' or label = 'odd'")).first().detected == 0
    assert unseen_attacks(table.limit(0)).count() == 0

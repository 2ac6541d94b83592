"""One store for all traffic: ids and saved statuses last, and what is lost is found again. All rows are made up for the test."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from flowlens.operators.incidents import attack_incidents
from flowlens.schemas import ALERT_SCHEMA, TRAFFIC_SCHEMA

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
REQUESTS = "update_seq long, alert_id long, status string"


def records_of(spark, rows):
    """Records from (id, prediction), otherwise alike."""
    return spark.createDataFrame([(i, NOON, "192.0.2.7", "198.51.100.9", 1, 2, "UDP", 1.5, 3, p, "LOW", 0.5, "live") for i, p in rows], TRAFFIC_SCHEMA)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def test_incidents_equal_a_plain_loop(spark):
    draw = random.Random(8)
    rows, alerts = [], []
    for i in range(900):
        victim = draw.choice(["a", " A", "b", "c", "c\t", "d"] if i % 10 else ["hot"])
        at = NOON + timedelta(seconds=600 * draw.randint(0, 60) + draw.choice([0, 0, 1, 300]))
        rows.append((i, at, draw.choice(["s1", "S1 ", "s2", "s3"]), victim, 1, 2, "UDP", 1.0, draw.choice([None, 5]), draw.choice(["DDoS", "Normal"]), "LOW", 1.0, "live"))
        alerts += [(1000 * k + i, at, "DDoS", "HIGH", "", None, None, draw.choice(["NEW", "RESOLVED"]), i) for k in range(draw.randint(0, 2))]
    expected, by_victim = set(), defaultdict(list)
    for row in sorted((r for r in rows if r[9] == "DDoS"), key=lambda r: r[1]):
        incidents = by_victim[row[3].strip().lower()]
        if not incidents or row[1] - incidents[-1][-1][1] > timedelta(minutes=10):
            incidents.append([])
        incidents[-1].append(row)
    for victim, incidents in by_victim.items():
        for found in incidents:
            own = [a for a in alerts if a[8] in {r[0] for r in found}]
            expected.add((victim, found[0][1].replace(tzinfo=None), found[-1][1].replace(tzinfo=None), len(found), len({r[2].strip().lower() for r in found}),
                          sum(r[8] or 0 for r in found), len(own), sum(a[7] == "NEW" for a in own)))
    result = attack_incidents(spark.createDataFrame(rows, TRAFFIC_SCHEMA), spark.createDataFrame(alerts, ALERT_SCHEMA)).toPandas()
    assert {tuple(x.to_pydatetime().replace(tzinfo=None) if hasattr(x, "to_pydatetime") else x for x in r) for r in result.itertuples(index=False)} == expected

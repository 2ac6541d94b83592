"""What the stored tables keep: every capture of a day, one copy of each, and alerts that can be listed and updated."""

from datetime import datetime, timezone

import pytest

from flowlens.operators import traffic as ops


def test_large_numbers_are_exact_or_rejected(spark):
    base = '{"source_ip": "a", "destination_ip": "b", "prediction": "Normal", "risk_level": "LOW", "packet_count": %s}'
    posts = spark.createDataFrame([(i, datetime(2026, 1, 1, tzinfo=timezone.utc), base % n) for i, n in enumerate(["9007199254740993", "1e30", "-2.9"])],
                                  "post_id long, received_at timestamp, body string")
    good, rejects = ops.ingest_records(posts)
    assert {r.post_id: r.packet_count for r in good.collect()} == {0: 9007199254740993, 2: -2}
    assert [(r.post_id, r.reason) for r in rejects.collect()] == [(1, "unreadable packet_count")]


@pytest.mark.parametrize("payload, reason, names", [
    ("[1]", "not_object", []), ('{"features": {}}', "missing", None), ("not json", "not_object", [])])
def test_feature_verdicts_say_why(spark, payload, reason, names):
    from flowlens.operators.scoring import feature_verdicts
    from flowlens.schemas import FEATURE_DISPLAY
    row = feature_verdicts(spark.createDataFrame([(1, payload)], "submission_id long, payload string")).first()
    assert (row.accepted, row.reason, row.names, row.vector) == (False, reason, FEATURE_DISPLAY if names is None else names, None)

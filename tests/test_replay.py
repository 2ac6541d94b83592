"""A new detector judging stored posts again. The posts are made up for the test."""

import json
from datetime import datetime, timezone

from flowlens.plans import detection
from flowlens.schemas import FEATURE_DISPLAY
from tests.conftest import data_dir


def post(number, prediction, risk="LOW", **changes):
    body = {"source_ip": "192.0.2.8", "destination_ip": " FD00::7\t", "prediction": prediction, "risk_level": risk,
            "features": {name: 1.5 for name in FEATURE_DISPLAY}} | changes
    return number, datetime(2026, 3, 1, tzinfo=timezone.utc), json.dumps(body)


def test_equal_features_get_equal_verdicts_whatever_the_old_ones(spark):
    lacking = {name: 1.5 for name in FEATURE_DISPLAY[1:]}
    posts = [post(1, "Normal"), post(2, "ddos"), post(3, "Normal", "high"), post(4, "DDoS", features=lacking),
             post(5, "DDoS", features=lacking | {FEATURE_DISPLAY[0]: "nan"}), post(6, "DDoS", source_ip=None)]
    table = spark.createDataFrame(posts, "post_id long, received_at timestamp, body string")
    verdicts = detection.replay_verdicts(table, detection.detector(spark, data_dir("sf0.001")))
    rows = {r.post_id: r for r in verdicts.collect()}
    assert {n: (r.destination_ip, r.old_alert, r.replayed) for n, r in rows.items()} == {
        1: ("fd00::7", False, True), 2: ("fd00::7", True, True), 3: ("fd00::7", True, True), 4: ("fd00::7", True, False), 5: ("fd00::7", True, False)}
    assert rows[1].new_alert is not None and rows[1].new_alert == rows[2].new_alert == rows[3].new_alert
    assert rows[4].new_alert is None and rows[5].new_alert is None
    changes = (3, 1, 0) if rows[1].new_alert else (0, 0, 2)
    assert [tuple(r) for r in detection.alert_changes(verdicts).collect()] == [("fd00::7", 5, 3, 2, *changes)]


def test_alerts_add_up_for_every_destination(spark):
    found = detection.replay_detector(spark, data_dir("sf0.001")).toPandas()
    assert found.destination_ip.is_unique and (found.replayed <= found.records).all() and found.replayed.sum() > 0
    assert (found.new_alerts == found.old_alerts + found.raised - found.cleared).all()

"""Record ingest, feature validation and search, on small made-up rows."""

import json
import math
from datetime import datetime, timezone

import pytest

from flowlens.operators import traffic
from flowlens.operators.scoring import align_features, align_with_medians, feature_verdicts, validate_features
from flowlens.plans import detection
from flowlens.schemas import FEATURE_DISPLAY
from tests.conftest import data_dir

T0 = datetime(2026, 11, 2, 8, 0, tzinfo=timezone.utc)
# Any finite numbers are valid; these only have to differ from one another.
GOOD = {name: 10 * i + 3 for i, name in enumerate(FEATURE_DISPLAY)}


def _posts(spark, bodies):
    return spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)],
                                 "post_id long, received_at timestamp, body string")


def test_ingest_rules(spark):
    base = {"source_ip": "10.0.0.1", "destination_ip": "10.0.0.2", "prediction": "Normal", "risk_level": "LOW"}
    bodies = [
        json.dumps(base | {"source_type": "sample"}),
        json.dumps({"source_ip": "10.0.0.1"}),
        json.dumps(base | {"source_port": 80.9, "destination_port": " 443 ", "packet_count": "12"}),
        json.dumps(base | {"source_port": "80.5"}),
        json.dumps(base | {"protocol": None, "confidence": "0.75", "flow_duration": "1e3"}),
        json.dumps(base | {"prediction": ""}),
        "[1, 2]",
        '{"source_ip": "10.0.0.1", ',
        json.dumps(base | {"packet_count": "junk"}),
    ]
    good, bad = traffic.ingest_records(_posts(spark, bodies))
    rows = {r["post_id"]: r for r in good.collect()}
    reasons = {r["post_id"]: r["reason"] for r in bad.collect()}
    assert set(rows) == {0, 2, 4, 5} and set(reasons) == {1, 3, 6, 7, 8}
    assert rows[0]["source_type"] == "live" and rows[0]["protocol"] == "TCP"
    assert (rows[2]["source_port"], rows[2]["destination_port"], rows[2]["packet_count"]) == (80, 443, 12)
    assert rows[4]["confidence"] == 0.75 and rows[4]["flow_duration"] == 1000.0
    assert reasons[6] == "not a JSON object" and reasons[1].startswith("missing")


def test_alerts_and_search(spark):
    recs = spark.createDataFrame([
        (1, T0, "198.18.4.20", "10.0.0.1", "DDoS", "HIGH", "TCP", "live"),
        (2, T0, "10.1.1.1", "10.0.0.1", "Normal", " high", "udp", "sample"),
        (3, T0, "10.1.1.2", "10.0.0.1", "normal", "low", "TCP", None),
        (4, T0, "10.1.1.3", "10.0.0.9", "ddos", "LOW", "TCP", "Wi-Fi capture"),
    ], "id long, timestamp timestamp, source_ip string, destination_ip string, prediction string, "
       "risk_level string, protocol string, source_type string")
    alerts = {r["record_id"] for r in traffic.derive_alerts(recs).collect()}
    assert alerts == {1, 4}
    hits = traffic.search_traffic(recs, term="UDP").collect()
    assert [r["id"] for r in hits] == [2] and hits[0]["total_pages"] == 1
    page2 = traffic.search_traffic(recs, page=2, page_size=3).collect()
    assert [r["position"] for r in page2] == [4] and page2[0]["total_pages"] == 2
    live = traffic.search_traffic(recs, source="LIVE").collect()
    assert sorted(r["id"] for r in live) == [1, 4]
    assert traffic.clamp_limit(0) == 1 and traffic.clamp_limit(10_000) == 500 and traffic.clamp_limit(None) == 50
    risk = {r["risk_level"]: r["records"] for r in traffic.risk_breakdown(recs).collect()}
    assert risk == {"HIGH": 1, "MEDIUM": 0, "LOW": 2}


def _subs(spark, payloads):
    return spark.createDataFrame([(i, T0, p) for i, p in enumerate(payloads)],
                                 "submission_id long, submitted_at timestamp, payload string")


def test_validate_and_align(spark):
    missing = {k: v for k, v in GOOD.items() if k != "Min Packet Length"}
    nan_text = json.dumps({"features": GOOD | {"Flow IAT Mean": 1.0}}).replace("1.0", "NaN", 1)
    payloads = [
        json.dumps(GOOD | {"note": "seen: NaN, twice"}),
        json.dumps({"features": GOOD, "source_ip": "1.2.3.4"}),
        json.dumps(missing),
        nan_text,
        json.dumps(GOOD | {"Flow IAT Mean": "12.5", "Inbound": True}),
        json.dumps(GOOD | {"Flow IAT Mean": "fast"}),
        "[1]",
    ]
    checked = {r["submission_id"]: r for r in validate_features(_subs(spark, payloads)).collect()}
    assert checked[0]["ok"] and checked[1]["ok"] and checked[4]["ok"]
    assert checked[4]["flow_iat_mean"] == 12.5 and checked[4]["inbound"] == 1.0
    assert checked[2]["error"] == "missing: Min Packet Length"
    assert not checked[3]["ok"] and "not finite" in checked[3]["error"]
    assert checked[5]["error"] == "Flow IAT Mean: not numeric" and checked[6]["error"] == "not_object"
    aligned = {r["submission_id"]: r for r in align_features(_subs(spark, payloads)).collect()}
    assert aligned[3]["ok"] and 0.0 in aligned[3]["vector"] and aligned[2]["error"] == "Min Packet Length"
    medians = {"min_packet_length": 7.0, "flow_iat_mean": 9.0}
    tolerant = {r["submission_id"]: r for r in align_with_medians(_subs(spark, payloads), medians).collect()}
    assert 6 not in tolerant and tolerant[2]["vector"][0] == 7.0 and tolerant[2]["filled"] == 1
    assert tolerant[5]["filled"] == 1 and tolerant[0]["filled"] == 0


@pytest.mark.parametrize("status,ok", [("  acknowledged\\t", True), ("closed?", False)])
def test_alert_update_statuses(spark, status, ok):
    alerts = spark.createDataFrame([(7, T0, "DDoS", "HIGH", "m", "1.1.1.1", "2.2.2.2", "NEW", 1)],
                                   "id long, timestamp timestamp, alert_type string, risk_level string, message string, "
                                   "source_ip string, destination_ip string, status string, record_id long")
    updates = spark.createDataFrame([(1, 7, status.replace("\\t", "\t")), (2, 8, "RESOLVED")],
                                    "update_seq long, alert_id long, status string")
    current, _, rejects = traffic.apply_alert_updates(alerts, updates)
    row = current.first()
    assert row["status"] == ("ACKNOWLEDGED" if ok else "NEW")
    reasons = {r["update_seq"]: r["reason"] for r in rejects.collect()}
    assert reasons[2] == "not found" and (1 not in reasons if ok else reasons[1] == "invalid status")


def test_posts_and_payloads_are_one_object_each(spark):
    base = json.dumps({"source_ip": "10.0.0.1", "destination_ip": "b", "prediction": "Normal", "risk_level": "LOW"})
    bodies = [base, base + " and more", base + "]", base + "," + base, base[:-1] + ', "source_ip": "last"}', f" {base}\n"]
    good, bad = traffic.ingest_records(_posts(spark, bodies))
    assert {r.post_id: r.source_ip for r in good.collect()} == {0: "10.0.0.1", 4: "last", 5: "10.0.0.1"}
    assert {r.reason for r in bad.collect()} == {"not a JSON object"} and bad.count() == 3
    sample = json.dumps(GOOD)
    verdicts = feature_verdicts(_subs(spark, [sample, sample + " more", sample[:-1] + ', "Inbound": 1}'])).collect()
    assert [(v.reason, v.accepted) for v in sorted(verdicts)] == [(None, True), ("not_object", False), (None, True)]


@pytest.mark.parametrize("text, reason", [("-nan", "nan"), (" +NaN\t", "nan"), ("-Infinity", "infinite"), ("INF", "infinite"), ("-", "not_numeric"), ("-1e3 ", None)])
def test_numeric_texts_of_features(spark, text, reason):
    row = feature_verdicts(_subs(spark, [json.dumps(GOOD | {"Flow IAT Mean": text})])).first()
    assert row.reason == reason and (row.vector is not None) == (reason is None)


def test_samples_keep_their_addresses_beside_a_bare_nan(spark):
    payload = lambda **more: json.dumps(GOOD | {"source_ip": "198.18.0.4", "source_port": " 53 "} | more)
    bundle = detection.detector(spark, data_dir("sf0.001"))
    payloads = [payload(other=float("nan")), payload(flow_duration=float("nan")), payload(source_port=float("inf")), payload(protocol=None)]
    rows, rejects = detection.analyze_submissions(_subs(spark, payloads), bundle)
    found = {r.submission_id: r for r in rows.collect()}
    assert sorted(found) == [0, 1, 3] and math.isnan(found[1].flow_duration)
    assert (found[0].source_ip, found[0].source_port, found[0].destination_ip, found[3].protocol) == ("198.18.0.4", 53, "10.0.0.1", "TCP")
    assert [tuple(r)[:2] for r in rejects.collect()] == [(2, "unreadable source_port")]

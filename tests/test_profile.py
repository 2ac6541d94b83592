"""Profiles of labelled exports, comparison of training runs and grading of risk. All rows are made up for the test."""

import json
from datetime import datetime, timezone

import pytest

from flowlens.operators import models, profile
from flowlens.plans import dataset, detection

COLUMNS = ["source_file", "row_index", "flow_id", "flow_duration", "similar_http", "label"]


@pytest.fixture(scope="module")
def records(spark):
    rows = [("a", "0", "f", "1.5", None, "BENIGN"), ("a", "0", "f", "1.5", None, "BENIGN"), ("a", "1", "g", "1.5", None, "BENIGN"),
            ("a", "2", "h", "inf", None, "Syn"), ("a", "3", "i", None, None, "Syn"), ("b", "7", "f", "#NUM!", None, None)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def by_file(df):
    return {r.source_file: tuple(r)[1:] for r in df.collect()}


def test_column_kinds_and_repeated_rows(records):
    assert by_file(profile.profile_files(records)) == {"a": (5, 2, 2, 1), "b": (1, 1, 2, 2)}
    assert by_file(profile.profile_duplicates(records)) == {"a": (5, 1, 2), "b": (1, 0, 0)}


def test_inspection_previews_each_of_the_first_rows_once(records):
    report = {r.source_file: r for r in dataset.inspect_records(records).collect()}
    assert [json.loads(row)["flow_id"] for row in report["a"].preview] == ["f", "g", "h"] and report["b"].preview is None
    assert (report["a"].rows, report["a"].exact_duplicate_rows) == (5, 1)


@pytest.mark.parametrize("f1, status", [(0.905, "similar"), (0.87, "moderate drop"), (0.8, "significant drop"), (0.95, "improved")])
def test_runs_are_graded_by_f1(spark, f1, status):
    row = models.compare_runs(("old", 0.9, 0.8), ("new", f1, 0.7), spark).first()
    assert (row.reference_model, row.new_model, row.status) == ("old", "new", status)
    assert (row.f1_change, row.recall_change) == pytest.approx((f1 - 0.9, -0.1))


def test_risk_follows_verdict_and_rate(spark):
    at = lambda minute: datetime(2026, 3, 1, 12, minute, 30, tzinfo=timezone.utc)
    flows = spark.createDataFrame([(1, at(0), "v", "DDoS", 0.95), (2, at(0), "v", "DDoS", 0.5), (3, at(0), "v", "Normal", 0.9),
                                   (4, at(1), "v", "DDoS", 0.95), (5, at(1), "v", "Normal", 0.9), (6, at(2), "v", "Normal", 0.9)],
                                  "flow_id long, end_ts timestamp, dst_ip string, prediction string, confidence double")
    rates = spark.createDataFrame([(at(0).replace(second=0), "v", 600.0), (at(1).replace(second=0), "v", 30.0)],
                                  "window_start timestamp, dst_ip string, packets_per_s double")
    tiers = lambda scored: [r.risk_tier for r in detection.grade_risk(flows, rates, scored).orderBy("flow_id").collect()]
    assert tiers(True) == ["Critical", "High", "Medium", "High", "Low", "Low"]
    assert tiers(False) == ["Critical"] * 3 + ["Medium"] * 2 + ["Low"]

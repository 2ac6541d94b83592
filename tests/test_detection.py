"""Capture scoring: summary laws, stored records and alerts, audit lines and bundle checks."""

import json

import pandas as pd
import pytest

from flowlens.operators import models
from flowlens.plans import detection
from flowlens.schemas import FEATURE_COLUMNS
from flowlens.session import scratch_path
from flowlens.sources.tables import read_table
from tests.conftest import data_dir


def test_capture_summary_laws(spark):
    root = data_dir("odd")
    row = detection.capture_summary(spark, root).first()
    assert row["packets"] + row["rejected_packets"] == len(pd.read_parquet(f"{root}/packets.parquet"))
    assert row["inbound_flows"] + row["outbound_flows"] == row["flows"]
    assert row["normal_flows"] + row["ddos_flows"] + row["failed_flows"] == row["flows"]
    assert row["high_risk_flows"] == row["ddos_flows"]


def test_bundle_round_trip_and_feature_order(spark):
    root = data_dir("sf0.01")
    bundle = detection.detector(spark, root)
    path = scratch_path(spark, "bundle-test")
    bundle.save(path)
    loaded = models.Bundle.load(path, require_features=FEATURE_COLUMNS)
    rows = read_table(spark, root, "training_flows").select("row_id", *FEATURE_COLUMNS).limit(50)
    a = bundle.score(rows).select("row_id", "probability_attack").toPandas().sort_values("row_id")
    b = loaded.score(rows).select("row_id", "probability_attack").toPandas().sort_values("row_id")
    assert a["probability_attack"].tolist() == b["probability_attack"].tolist()
    with pytest.raises(ValueError):
        models.Bundle.load(path, require_features=list(reversed(FEATURE_COLUMNS)))
    with pytest.raises(Exception):
        bundle.save(path)


def test_retried_append_adds_nothing(spark):
    from flowlens.plans import traffic
    root = data_dir("sf0.01")
    back = traffic.append_records(spark, root).toPandas()
    source = pd.read_parquet(f"{root}/traffic_records.parquet")
    assert len(back) == len(source) and back["id"].is_unique
    assert (back["date"].astype(str) == source.set_index("id").loc[back["id"], "timestamp"]
            .dt.strftime("%Y-%m-%d").to_numpy()).all()

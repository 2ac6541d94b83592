"""Each deterministic table query equals its DuckDB reference SQL."""

import pytest

from flowlens.plans import  reference_sql, traffic
from tests.conftest import data_dir
from tests.sql_check import assert_same_rows, duckdb_frame

QUERIES = {
    "derive_alerts": traffic.derive_alerts,
    "ingest_records": traffic.ingest_records,
    "recent_traffic": traffic.recent_traffic,
    "recent_alerts": traffic.recent_alerts,
    "dashboard_summary": traffic.dashboard_summary,
    "prediction_breakdown": traffic.prediction_breakdown,
    "risk_breakdown": traffic.risk_breakdown,
    "classify_provenance": traffic.classify_provenance,
    "search_traffic": traffic.search_traffic,
    "search_alerts": traffic.search_alerts,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    actual = QUERIES[name](spark, root).toPandas()
    expected = duckdb_frame(root, reference_sql(name))
    assert_same_rows(actual, expected)

"""Jobs over the stored traffic, alert and posted-record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import traffic as ops
from flowlens.schemas import ALERT_UPDATE_SCHEMA, TRAFFIC_COLUMNS
from flowlens.session import scratch_path
from flowlens.sources.store import append_batch, batch_identity, read_store
from flowlens.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def ingest_records(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Posted monitoring records accepted into the traffic table; rejects and alerts are stored beside it."""
    posts = _t(spark, root, "record_posts")
    good, rejects = ops.ingest_records(posts)
    store, batch = store or scratch_path(spark, "ingest-store"), batch_identity(posts, ["post_id", "received_at", "body"])
    append_batch(good, f"{store}/traffic_records", batch)
    append_batch(rejects, f"{store}/rejects", batch)
    stored = spark.read.schema(good.schema).parquet(f"{store}/traffic_records/*/batch_id=b{batch}") if not good.isEmpty() else good
    append_batch(ops.new_alerts(stored), f"{store}/alerts", batch)
    return stored


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Posted monitoring records that were rejected, with the reason."""
    _, bad = ops.ingest_records(_t(spark, root, "record_posts"))
    return bad.select("post_id", "reason")


def derive_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised by stored traffic records."""
    return ops.derive_alerts(_t(spark, root, "traffic_records"))


def recent_traffic(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Newest traffic records first."""
    return ops.newest_first(_t(spark, root, "traffic_records").select(*TRAFFIC_COLUMNS), limit)


def recent_alerts(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Newest alerts first."""
    return ops.newest_first(_t(spark, root, "alerts"), limit)


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard counts over the whole tables."""
    updates = read_table(spark, root, "alert_updates", ALERT_UPDATE_SCHEMA)
    return ops.dashboard_summary(_t(spark, root, "traffic_records"), _t(spark, root, "alerts"), updates)


def prediction_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return ops.prediction_breakdown(_t(spark, root, "traffic_records"))


def risk_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return ops.risk_breakdown(_t(spark, root, "traffic_records"))


def classify_provenance(spark: SparkSession, root: str) -> DataFrame:
    return ops.classify_provenance(_t(spark, root, "traffic_records"))


def search_traffic(spark: SparkSession, root: str, term: str = "", prediction: str = "ALL", risk: str = "ALL",
                   source: str = "ALL", page: int = 1, page_size: int = 10) -> DataFrame:
    return ops.search_traffic(_t(spark, root, "traffic_records").select(*TRAFFIC_COLUMNS),
                              term, prediction, risk, source, page, page_size)


def search_alerts(spark: SparkSession, root: str, term: str = "", status: str = "ALL",
                  risk: str = "ALL") -> DataFrame:
    return ops.search_alerts(_t(spark, root, "alerts"), term, status, risk)


def append_records(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append traffic records and alerts to date-partitioned stores, retry the batch, read back.

    The retried append of the same batch identity adds nothing.
    """
    store = store or scratch_path(spark, "record-store")
    records = _t(spark, root, "traffic_records").select(*TRAFFIC_COLUMNS)
    alerts = _t(spark, root, "alerts")
    for _ in range(2):
        append_batch(records, f"{store}/traffic_records", "initial")
        append_batch(alerts, f"{store}/alerts", "initial")
    back = read_store(spark, f"{store}/traffic_records")
    return back.select("id", "timestamp", "date", *[c for c in TRAFFIC_COLUMNS if c not in ("id", "timestamp")])


def read_alert_store(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, f"{store}/alerts")

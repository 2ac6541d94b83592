"""Dashboard counts that follow new records and status requests alike.

Both arrive in one stream, so either sets off a trigger. Each trigger adds what is new to
the figures and statuses that the one before left, and reads nothing older than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators import traffic
from flowlens.sources.store import read_snapshot, write_snapshot

RECORD_COUNTS = ["total_records", "normal_records", "ddos_records", "high_risk_records"]
DASHBOARD_SCHEMA = ", ".join(f"{name} bigint" for name in [*RECORD_COUNTS, "active_alerts"])
STATUSES = "alert_id bigint, new_status string, last_update_seq bigint"


def dashboard_changes(records_stream: DataFrame, updates_stream: DataFrame) -> DataFrame:
    """New traffic records and alert status requests as one stream."""
    records = records_stream.select(F.lit(True).alias("is_record"), "prediction", "risk_level")
    updates = updates_stream.select(F.lit(False).alias("is_record"), "alert_id", "update_seq", "status")
    return records.unionByName(updates, allowMissingColumns=True)


def _latest(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The newest valid status of each alert, from those known and the requests of a batch."""
    new = batch.where(~F.col("is_record")).select("alert_id", traffic.normalized_status(F.col("status")).alias("new_status"), F.col("update_seq").alias("last_update_seq"))
    return known.unionByName(new.where(F.col("new_status").isin(*traffic.ALERT_STATUSES))).groupBy("alert_id").agg(
        F.max_by("new_status", F.struct("last_update_seq", "new_status")).alias("new_status"), F.max("last_update_seq").alias("last_update_seq"))


def dashboard_writer(path: str, alerts: DataFrame):
    """foreachBatch handler for :func:`dashboard_changes`: one dashboard row for each trigger, as versions of ``path``/counts.

    A repeated trigger starts from the version before its own, so it counts nothing twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        if not batch.where(~F.col("is_record")).isEmpty():
            write_snapshot(_latest(batch, read_snapshot(spark, f"{path}/statuses", STATUSES, batch_id - 1)), f"{path}/statuses", batch_id)
        statuses = read_snapshot(spark, f"{path}/statuses", STATUSES, batch_id)
        current = alerts.join(statuses, alerts["id"] == statuses["alert_id"], "left").select(F.coalesce("new_status", "status").alias("status"))
        counts = traffic.traffic_counts(batch.where("is_record")).unionByName(
            read_snapshot(spark, f"{path}/counts", DASHBOARD_SCHEMA, batch_id - 1).select(*RECORD_COUNTS))
        totals = counts.agg(*[F.sum(c).alias(c) for c in RECORD_COUNTS])
        write_snapshot(totals.crossJoin(traffic.active_alert_count(current)), f"{path}/counts", batch_id)
        batch.unpersist()
    return handle

"""Findings from stored records and their alerts: attack incidents, and alerts that are missing or without cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.text import strip_ws
from flowlens.operators.traffic import alert_rule

QUIET_SECONDS = 600


def attack_incidents(records: DataFrame, alerts: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Attack records joined to incidents per victim; ``alerts`` hold their current status.

    A record more than ``quiet_seconds`` after the one before starts a new incident.
    Two records in the same stretch of that length are never so far apart. So records
    are first added up by victim, stretch and source, and only the stretches are put in
    order: a victim of very many records has no more of them than any other.
    """
    by_record = alerts.where("record_id is not null").groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status").isin("NEW", "ACKNOWLEDGED")).alias("open"))
    address = lambda name: F.lower(strip_ws(F.col(name)))
    attacks = records.where(alert_rule(F.col("prediction"), F.col("risk_level")))
    joined = attacks.join(by_record, attacks["id"] == by_record["record_id"], "left").select(
        address("destination_ip").alias("victim"), address("source_ip").alias("source"), F.unix_micros("timestamp").alias("at"),
        F.floor(F.unix_micros("timestamp") / F.lit(quiet_seconds * 1_000_000)).alias("stretch"), "packet_count", "n", "open")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    parts = joined.groupBy("victim", "stretch", "source").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("records"), total("packet_count"), total("n"), total("open"))
    in_order = Window.partitionBy("victim").orderBy("stretch")
    stretches = parts.groupBy("victim", "stretch").agg(F.min("first").alias("begin"), F.max("last").alias("end"))
    starts = F.coalesce(F.col("begin") - F.lag("end").over(in_order) > quiet_seconds * 1_000_000, F.lit(True))
    known = stretches.withColumn("start", F.when(starts, F.col("begin"))).select(
        F.col("victim").alias("v"), F.col("stretch").alias("s"), F.last("start", ignorenulls=True).over(in_order).alias("start"))
    same = (parts["victim"] == known["v"]) & (parts["stretch"] == known["s"])
    by_source = parts.join(known, same).groupBy("victim", "start", "source").agg(
        F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ("records", "packet_count", "n", "open")])
    return by_source.groupBy("victim", "start").agg(
        F.timestamp_micros(F.max("last")).alias("end_ts"), F.sum("records").alias("records"), F.count("source").alias("sources"),
        F.sum("packet_count").alias("packets"), F.sum("n").alias("alerts"), F.sum("open").alias("open_alerts")).select(
        "victim", F.timestamp_micros("start").alias("start_ts"), "end_ts", "records", "sources", "packets", "alerts", "open_alerts")


def alert_findings(records: DataFrame, alerts: DataFrame) -> DataFrame:
    """Where alerts don't fit their records: finding, record_id and alert_id.

    missing: a record calls for an alert and has none. unfounded: an alert's record
    doesn't exist or calls for none. repeated: its record has an alert with a lower id.
    Alerts without a record_id are left alone.
    """
    calls = records.where(alert_rule(F.col("prediction"), F.col("risk_level"))).select(F.col("id").alias("called")).distinct()
    named = alerts.where("record_id is not null").select("record_id", F.col("id").alias("alert_id"))
    firsts = named.groupBy(F.col("record_id").alias("first_of")).agg(F.min("alert_id").alias("first_id"))
    known = calls.join(firsts, F.col("called") == F.col("first_of"), "full")
    missing = known.where("first_of is null").select(F.lit("missing").alias("finding"), F.col("called").alias("record_id"), F.lit(None).cast("long").alias("alert_id"))
    finding = F.when(F.col("called").isNull(), "unfounded").when(F.col("alert_id") > F.col("first_id"), "repeated")
    others = named.join(known, F.col("record_id") == F.col("first_of")).select(finding.alias("finding"), "record_id", "alert_id").where("finding is not null")
    return missing.unionByName(others)

"""Streaming flow assembly: flows are emitted once each, after they have been idle.

Each trigger reduces its own packets to summaries, by the same steps as the batch plan
(:mod:`flowlens.operators.flows`), and merges them with those of the flows still open. So
a flow's state is one row however long it lasts, and a flood within one flow fills many
tasks. A packet more than the idle timeout after every earlier one of its flow opens a new
segment (a gap of exactly the timeout stays); a flow also closes once the watermark, the
latest capture time less the allowed lateness, has passed its last packet by the timeout.
A finished stream equals :func:`flowlens.operators.flows.split_idle_flows`.

The state is kept below one folder in versions, one for each trigger, and a repeated
trigger starts from the version before its own: ``open`` has the open flows, ``closed``
how many segments of a flow each trigger closed, which numbers the later ones, and
``clock`` the latest capture time and the packets dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators import flows as assembly
from flowlens.operators.flows import FLAG_BITS, KEY, SIDES, UNIT
from flowlens.operators.inbound import tag_inbound
from flowlens.schemas import FEATURE_COLUMNS
from flowlens.sources.packets import normalize_packets
from flowlens.sources.store import newest_snapshot, read_snapshot, write_snapshot

KEY_SCHEMA = "protocol string, a_ip string, a_port int, b_ip string, b_port int"
SIDE_FIELDS = {"n": "bigint", "bytes": "bigint", "hdr": "bigint", "minlen": "int", "last_ts": "bigint", "win": "int", "win_seq": "bigint",
               "gn": "bigint", "gs": "bigint", "gmax": "bigint", "gm2": "double"}
TOTALS = ["last_ts", "start_us", "end_us", "n", "fg_n", "fg_s", *[f"{name}_count" for name, _ in FLAG_BITS]]
OPEN_SCHEMA = ", ".join([KEY_SCHEMA, "first_seq bigint", "opening struct<sender_is_a: boolean, is_synack: boolean, same_ends: boolean>",
                         *[f"{c} bigint" for c in TOTALS], *[f"{p}_{f} {t}" for p, _ in SIDES for f, t in SIDE_FIELDS.items()]])
CLOSED_SCHEMA = f"{KEY_SCHEMA}, segments bigint, end_us bigint"
CLOCK_SCHEMA = "latest_us bigint, late_packets bigint"
STREAM_FLOW_COLUMNS = ["flow_id", "segment", "start_ts", "end_ts", "packet_count", *FEATURE_COLUMNS]


def _resume_same_ends(summaries: DataFrame) -> DataFrame:
    """Correct the sides of flows whose two ends are the same, where a summary goes on with an open segment.

    Only the SYN+ACK that opens a segment counts as sent by side b. A summary that starts
    with one, but isn't the first of its segment, is cut in two: that packet, now side a's,
    and the rest.
    """
    resumed = F.col("opening.same_ends") & F.col("opening.is_synack") & (F.col("chunk") > F.col("_first"))
    parts = summaries.withColumn("_first", F.min("chunk").over(Window.partitionBy(*UNIT))).withColumn(
        "_part", F.explode(F.when(resumed, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0)))))
    is_rest, is_whole = F.col("_part") == 2, F.col("_part") == 0
    columns = {c: F.when(~is_rest, F.col(c)) for c in ["first_ts", *TOTALS]}
    for f in [*SIDE_FIELDS, "first_ts"]:
        none = F.lit(0 if f in ("n", "gn", "gm2") else None)
        columns[f"a_{f}"] = F.when(F.col("_part") == 1, F.col(f"b_{f}")).otherwise(F.col(f"a_{f}"))
        columns[f"b_{f}"] = F.when(is_whole, F.col(f"b_{f}")).otherwise(none)
    return parts.withColumns(columns | {"chunk": F.struct("chunk", "_part")}).drop("_part", "_first")


def _merged(packets: DataFrame, opened: DataFrame, idle_timeout_s: float) -> DataFrame:
    """One row per segment of the flows that are open or have new packets, numbered from 1 within each flow."""
    prepared, n_packets = assembly.prepare_and_size(packets, idle_timeout_s=idle_timeout_s)
    before = opened.withColumns({"chunk": F.lit(-1).cast("long"), "segment": F.lit(0)})
    summaries = before.unionByName(assembly.chunk_stats(prepared), allowMissingColumns=True)
    by_flow = summaries.repartition(assembly.tasks_for(packets.sparkSession, n_packets + opened.count()), *KEY)
    return assembly.merge_units(_resume_same_ends(assembly.merge_segments(by_flow, idle_timeout_s)), resumable=True)


def _numbered(closing: DataFrame, state: str, batch_id: int, since_us: int | None) -> DataFrame:
    """Go on with the segment numbers of earlier triggers; flows that closed before ``since_us`` start again."""
    spark = closing.sparkSession
    if newest_snapshot(spark, f"{state}/closed", batch_id - 1) is None:
        return closing
    closed = spark.read.schema(f"{CLOSED_SCHEMA}, batch_id bigint").parquet(f"{state}/closed").where(F.col("batch_id") < batch_id)
    if since_us is not None:
        closed = closed.where(F.col("end_us") >= since_us)
    earlier = closed.groupBy(*KEY).agg(F.sum("segments").alias("_earlier"))
    return closing.join(earlier, KEY, "left").withColumn("segment", (F.col("segment") + F.coalesce("_earlier", F.lit(0))).cast("int")).drop("_earlier")


def flow_features(units: DataFrame, subnets: DataFrame) -> DataFrame:
    """Closed segments as flows with endpoints and their 20 features."""
    flows = tag_inbound(assembly._oriented(units), subnets, "dst_ip")
    return flows.select(
        "flow_id", "segment", F.timestamp_micros(F.col("start_us")).alias("start_ts"),
        F.timestamp_micros(F.col("end_us")).alias("end_ts"), F.col("n").cast("long").alias("packet_count"),
        (F.col("end_us") - F.col("start_us")).alias("duration_us"),
        "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
        *assembly._feature_columns(flows))


def flow_follower(state: str, subnets: DataFrame, emit: Callable[[DataFrame, int], None], idle_timeout_s: float = 120.0,
                  lateness_s: float = 1800.0, key_retention_s: float | None = None):
    """foreachBatch handler for packets; gives ``emit`` the flows that each trigger closes, with the trigger's number.

    ``emit`` must write a repeated trigger's flows to the same place. Segments of the same
    endpoints are numbered on for good, or for ``key_retention_s`` seconds after one closed.
    """
    timeout_us, lateness_us = int(round(idle_timeout_s * 1_000_000)), int(round(lateness_s * 1_000_000))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, packets = batch.sparkSession, normalize_packets(batch)
        clock = read_snapshot(spark, f"{state}/clock", CLOCK_SCHEMA, batch_id - 1).first()
        captured, late_packets = F.unix_micros("ts"), clock.late_packets if clock else 0
        is_late = captured < clock.latest_us - lateness_us if clock and clock.latest_us is not None else F.lit(False)
        newest, late = packets.agg(F.max(captured), F.count_if(is_late)).first()
        latest_us = max((t for t in (newest, clock and clock.latest_us) if t is not None), default=None)
        if latest_us is not None:
            opened = read_snapshot(spark, f"{state}/open", OPEN_SCHEMA, batch_id - 1)
            watermark_us = latest_us - lateness_us
            units = _merged(packets.where(~is_late), opened, idle_timeout_s)
            is_last = F.col("segment") == F.max("segment").over(Window.partitionBy(*KEY))
            units = units.withColumn("_open", is_last & (F.col("end_us") + timeout_us >= watermark_us)).persist()
            closing = units.where(~F.col("_open")).drop("_open")
            since_us = None if key_retention_s is None else watermark_us - int(round(key_retention_s * 1_000_000))
            emit(flow_features(_numbered(closing, state, batch_id, since_us), subnets), batch_id)
            write_snapshot(closing.groupBy(*KEY).agg(F.count(F.lit(1)).alias("segments"), F.max("end_us").alias("end_us")), f"{state}/closed", batch_id)
            still_open = units.where("_open").withColumnsRenamed({f"{p}_m2": f"{p}_gm2" for p, _ in SIDES})
            write_snapshot(still_open.select(*opened.columns), f"{state}/open", batch_id)
            units.unpersist()
        write_snapshot(spark.createDataFrame([(latest_us, late_packets + late)], CLOCK_SCHEMA).coalesce(1), f"{state}/clock", batch_id)
    return handle


def late_packets(spark: SparkSession, state: str) -> int:
    """Packets dropped so far because they came later than the allowed lateness."""
    clock = read_snapshot(spark, f"{state}/clock", CLOCK_SCHEMA).first()
    return clock.late_packets if clock else 0

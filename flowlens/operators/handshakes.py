"""TCP handshakes that are begun and not completed, and how many a server had open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schemas import ACK, RST, SYN

GIVE_UP_SECONDS = 120
STRETCH_SECONDS = 10
SERVER = ["server_ip", "server_port"]
ENDPOINTS = ["client_ip", "client_port", *SERVER]


def _stretch(micros: str):
    return F.floor(F.col(micros) / F.lit(STRETCH_SECONDS * 1_000_000)).alias("stretch")


def handshake_events(packets: DataFrame) -> DataFrame:
    """What packets mean to handshakes between two endpoints: syn, completed or reset.

    A reset concerns both directions, as either endpoint may be the client.
    """
    has = lambda bit: F.col("tcp_flags").bitwiseAND(bit) != 0
    kind = F.when(has(RST), "reset").when(has(SYN) & ~has(ACK), "syn").when(has(ACK) & ~has(SYN), "completed")
    ends = [["src_ip", "src_port"], ["dst_ip", "dst_port"]]
    side = lambda client, server: F.struct(*[F.col(c).alias(name) for c, name in zip(client + server, ENDPOINTS)])
    sides = F.when(kind == "reset", F.array(side(*ends), side(*ends[::-1]))).otherwise(F.array(side(*ends)))
    tcp = packets.where((F.col("protocol") == "TCP") & kind.isNotNull())
    return tcp.select(F.explode(sides).alias("_side"), F.unix_micros("ts").alias("at"), "seq", kind.alias("kind")).select(
        "_side.*", "at", _stretch("at"), "seq", "kind")


def handshake_changes(packets: DataFrame) -> DataFrame:
    """For each SYN, whether it begins an attempt, and how and when the attempt ends if no further SYN belongs to it.

    Both follow from the events right before and after the SYN. They are looked up within
    ``STRETCH_SECONDS``, so a connection of very many packets fills many tasks. Only
    the first and last event of each stretch are compared with other stretches.
    """
    events = handshake_events(packets)
    near = Window.partitionBy(*ENDPOINTS, "stretch").orderBy("at", "seq")
    event = F.struct("at", "seq", "kind")
    syns = events.select("*", F.lag(event).over(near).alias("before"), F.lead(event).over(near).alias("after")).where("kind = 'syn'")
    along = Window.partitionBy(*ENDPOINTS).orderBy("stretch")
    edges = events.groupBy(*ENDPOINTS, "stretch").agg(F.min(event).alias("first"), F.max(event).alias("last")).select(
        *ENDPOINTS, "stretch", F.lag("last").over(along).alias("earlier"), F.lead("first").over(along).alias("later"))
    known = syns.join(edges, [*ENDPOINTS, "stretch"]).select(
        *SERVER, "at", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
    patience = GIVE_UP_SECONDS * 1_000_000
    goes_on = (F.col("before.kind") == "syn") & (F.col("at") - F.col("before.at") < patience)
    in_time = F.coalesce(F.col("after.at") - F.col("at") < patience, F.lit(False))
    end = F.when(~in_time, "abandoned").when(F.col("after.kind") != "syn", F.col("after.kind"))
    return known.select(*SERVER, F.col("at").alias("begin"), (~F.coalesce(goes_on, F.lit(False))).alias("begins"), end.alias("end"),
                        F.when(in_time, F.col("after.at")).otherwise(F.col("at") + patience).alias("end_at"))


def syn_backlog(packets: DataFrame) -> DataFrame:
    """Per server: handshakes begun, completed, reset and abandoned, and the most that were half-open at once.

    ``packets`` are normalized; rows without TCP flags and repeated rows change nothing. A handshake
    is half-open from its first SYN until the client's ACK, a reset, or ``GIVE_UP_SECONDS``
    after its last SYN. ``peak_ts`` is the first moment of the peak, null if none was open.
    Openings and closings are added up by moment, then by stretch, and each stretch keeps its
    own peak. So a flooded server needs one row for each stretch, not its packets, in one task.
    """
    changes = handshake_changes(packets)
    begun, ended = F.when(F.col("begins"), 1).otherwise(0), F.col("end").isNotNull()
    moments = F.array(F.struct(F.col("begin").alias("at"), begun.alias("change"), F.lit(None).cast("string").alias("end")),
                      F.struct(F.col("end_at").alias("at"), F.when(ended, -1).otherwise(0).alias("change"), "end"))
    each = changes.select(*SERVER, F.explode(moments).alias("m")).select(*SERVER, "m.*").where("change <> 0")
    ends = ("completed", "reset", "abandoned")
    by_moment = each.groupBy(*SERVER, _stretch("at"), "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("attempts"), *[F.count_if(F.col("end") == e).alias(e) for e in ends])
    counts = ["attempts", *ends]
    within = Window.partitionBy(*SERVER, "stretch").orderBy("at")
    rising = by_moment.withColumn("open", F.sum("change").over(within))
    highest = F.max(F.struct("open", (-F.col("at")).alias("sooner")))
    stretches = rising.groupBy(*SERVER, "stretch").agg(highest.alias("peak"), F.sum("change").alias("change"), *[F.sum(c).alias(c) for c in counts])
    earlier = F.coalesce(F.sum("change").over(Window.partitionBy(*SERVER).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    peaks = stretches.withColumn("peak", F.struct((F.col("peak.open") + earlier).alias("open"), F.col("peak.sooner").alias("sooner")))
    return peaks.groupBy(*SERVER).agg(*[F.sum(c).alias(c) for c in counts], F.max("peak").alias("peak")).select(
        *SERVER, *counts, F.col("peak.open").alias("peak_half_open"), F.when(F.col("peak.open") > 0, F.timestamp_micros(-F.col("peak.sooner"))).alias("peak_ts"))

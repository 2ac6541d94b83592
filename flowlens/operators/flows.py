"""Bidirectional flow assembly: orientation, inter-arrival gaps, counters and features.

A flow is every packet sharing a protocol and an unordered pair of endpoints
(ip, port).  Packets are taken in arrival order (``seq``).

Plan shape.  All packet-level work runs after a single hash exchange on
(undirected flow key, seq chunk).  The chunk is a contiguous range of ``seq``
values, sized so that a chunk holds about ``rows_per_chunk`` packets over the
whole capture; one hot 5-tuple (a reflection flood can hold a large share of all
packets) is therefore spread over many tasks instead of landing on one.  The exchange
has more partitions for more packets, so a task sorts about as many in any capture.  Inside a
chunk, ``lag`` windows give the gaps; each chunk is reduced to one row of
mergeable partial statistics (counts, sums, minima, first/last times, mean and
M2 of the gaps).  A small window over the chunk rows of a flow then supplies the
gap across each chunk boundary, and partial statistics merge with the parallel
variance formula.  Idle gaps are found within chunks first, and the summaries of two chunks
join where no gap lies between them.  Packet-level outputs join the chunk carry rows back on
(key, chunk), which shuffles only the small side.

Both directions of a flow are summarised as "side a" (sent by the lower
endpoint) and "side b"; orientation, decided by the flow's first packet, only
chooses which side is forward.  Flows whose two endpoints are identical are the
one case where direction depends on the opening packet itself; their first seq
is broadcast (when there are few such flows) so they are chunked like the rest,
and otherwise, or within idle-split segments, each stays in one chunk.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.numeric import finite_or_zero
from flowlens.operators.inbound import tag_inbound
from flowlens.schemas import ACK, FEATURE_COLUMNS, FIN, PSH, RST, SYN, URG

KEY = ["protocol", "a_ip", "a_port", "b_ip", "b_port"]
UNIT = KEY + ["segment"]
PACKETS_PER_TASK = 250_000
# So a flow's share of a chunk never exceeds what one task is meant to sort.
DEFAULT_ROWS_PER_CHUNK = PACKETS_PER_TASK
SIDES = (("a", True), ("b", False))
FLAG_BITS = (("fin", FIN), ("syn", SYN), ("rst", RST), ("psh", PSH), ("ack", ACK), ("urg", URG))


def key_packets(packets: DataFrame) -> DataFrame:
    """Add the undirected flow key, the sender side, time in microseconds and the SYN+ACK test."""
    src = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port"))
    dst = F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    lo, hi = F.least(src, dst), F.greatest(src, dst)
    flags = F.coalesce(F.col("tcp_flags"), F.lit(0))
    keyed = packets.select(
        "*",
        lo["ip"].alias("a_ip"), lo["port"].alias("a_port"),
        hi["ip"].alias("b_ip"), hi["port"].alias("b_port"),
        F.unix_micros(F.col("ts").cast("timestamp")).alias("ts_us"),
        ((F.col("protocol") == "TCP") & (flags.bitwiseAND(SYN | ACK) == (SYN | ACK))).alias("is_synack"),
    )
    return keyed.select(
        "*",
        ((F.col("src_ip") == F.col("a_ip")) & (F.col("src_port") == F.col("a_port"))).alias("sender_is_a"),
        ((F.col("a_ip") == F.col("b_ip")) & (F.col("a_port") == F.col("b_port"))).alias("same_ends"),
    )


# Flows with identical endpoints are chunked only when this many or fewer exist (their first
# seq is then broadcast); beyond it they stay in one chunk each.
SAME_ENDS_BROADCAST_LIMIT = 100_000


def chunk_plan(keyed: DataFrame, rows_per_chunk: int | None) -> tuple[Column, int, int]:
    """(chunk column, packets with identical endpoints, packets).

    Chunks are contiguous seq ranges holding about ``rows_per_chunk`` packets each,
    sized from one small aggregate (min, max and count of seq).
    """
    if not rows_per_chunk:
        return F.lit(0).cast("long"), 0, 0
    stats = keyed.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("same_ends")).alias("eq")).first()
    if not stats or not stats["n"]:
        return F.lit(0).cast("long"), 0, 0
    n_chunks = max(1, math.ceil(stats["n"] / rows_per_chunk))
    width = (stats["hi"] - stats["lo"]) // n_chunks + 1
    return F.expr(f"(seq - {int(stats['lo'])}L) div {int(width)}L"), int(stats["eq"]), int(stats["n"])


def _gap(now: Column, before: Column) -> Column:
    return F.when(before.isNotNull() & now.isNotNull(), F.greatest(F.lit(0).cast("long"), now - before))


def assign_segments(chunked: DataFrame, idle_timeout_s: float | None) -> DataFrame:
    """Add ``segment`` (1, 2, ...), which counts the idle gaps within one chunk of a flow.

    A packet more than the timeout after every earlier one of the chunk starts a new
    segment; a gap of exactly the timeout stays. Packets of earlier chunks can only
    close such gaps, which :func:`merge_segments` does on the summaries.
    """
    if idle_timeout_s is None:
        return chunked.withColumn("segment", F.lit(1))
    in_order = Window.partitionBy(*KEY, "chunk").orderBy("seq", "ts_us")
    latest = F.max("ts_us").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("ts_us") > latest + _micros(idle_timeout_s), F.lit(False)).cast("int")
    return chunked.withColumn("_new", new).withColumn(
        "segment", (1 + F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).cast("int")).drop("_new")


def merge_segments(summaries: DataFrame, idle_timeout_s: float | None) -> DataFrame:
    """Number the segments of whole flows, joining those that no idle gap separates from what came before."""
    if idle_timeout_s is None:
        return summaries
    in_order = Window.partitionBy(*KEY).orderBy("chunk", "segment")
    latest = F.max("end_us").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first_ts") > latest + _micros(idle_timeout_s), F.lit(True)).cast("int")
    numbered = summaries.withColumn("_new", new).withColumn("_segment", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.withColumn("chunk", F.struct("chunk", "segment")).withColumn("segment", F.col("_segment")).drop("_new", "_segment")


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def prepare_packets(packets: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
                    idle_timeout_s: float | None = None) -> DataFrame:
    """Normalized packets with flow key, chunk, segment, side and in-chunk gaps."""
    return prepare_and_size(packets, rows_per_chunk, idle_timeout_s)[0]


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many partitions hold so many packets, or as many summaries at most."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / PACKETS_PER_TASK))


def prepare_and_size(packets: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
                     idle_timeout_s: float | None = None) -> tuple[DataFrame, int]:
    """:func:`prepare_packets` with the number of packets, which is 0 when they are not chunked."""
    keyed = key_packets(packets)
    chunk, same_ends_packets, n_packets = chunk_plan(keyed, rows_per_chunk)
    first_known = F.lit(None).cast("long")
    if same_ends_packets and idle_timeout_s is None:
        firsts = (keyed.where(F.col("same_ends")).groupBy(*KEY).agg(F.min("seq").alias("_flow_first")))
        if firsts.count() <= SAME_ENDS_BROADCAST_LIMIT:
            keyed = keyed.join(F.broadcast(firsts), KEY, "left")
            first_known = F.col("_flow_first")
    if "_flow_first" in keyed.columns:
        chunked = keyed.withColumn("chunk", chunk)
    else:
        chunked = keyed.withColumn("chunk", F.when(F.col("same_ends"), F.lit(0).cast("long")).otherwise(chunk))
    if n_packets:
        chunked = chunked.repartition(tasks_for(keyed.sparkSession, n_packets), *KEY, "chunk")
    seg = assign_segments(chunked, idle_timeout_s)
    # Exact copies share seq and ts; one row identity orders them the same way in the
    # flow window and the direction window, so each copy gets both of its gaps.
    seg = seg.withColumn("_copy", F.monotonically_increasing_id())
    part = UNIT + ["chunk"]
    w = Window.partitionBy(*part).orderBy("seq", "ts_us", "_copy")
    opening = F.col("is_synack") & (F.col("seq") == F.coalesce(first_known, F.first("seq").over(w)))
    side = F.when(F.col("same_ends"), ~opening).otherwise(F.col("sender_is_a"))
    df = seg.withColumn("side", side).withColumn("_prev", F.lag("ts_us").over(w))
    wd = Window.partitionBy(*part, "side").orderBy("seq", "ts_us", "_copy")
    df = df.withColumn("_prev_dir", F.lag("ts_us").over(wd))
    return (df.withColumn("flow_gap", _gap(F.col("ts_us"), F.col("_prev")))
              .withColumn("dir_gap", _gap(F.col("ts_us"), F.col("_prev_dir")))
              .drop("_prev", "_prev_dir", "_copy", "_flow_first")), n_packets


def _side_aggs(prefix: str, flag: bool) -> list[Column]:
    on = F.col("side") if flag else ~F.col("side")
    win_ok = on & F.col("tcp_window").isNotNull()
    gap = F.when(on, F.col("dir_gap"))
    return [
        F.count_if(on).alias(f"{prefix}_n"),
        F.sum(F.when(on, F.col("length"))).alias(f"{prefix}_bytes"),
        F.sum(F.when(on, F.col("header_length"))).alias(f"{prefix}_hdr"),
        F.min(F.when(on, F.col("length"))).alias(f"{prefix}_minlen"),
        F.min_by("ts_us", F.when(on, F.col("seq"))).alias(f"{prefix}_first_ts"),
        F.max_by("ts_us", F.when(on, F.col("seq"))).alias(f"{prefix}_last_ts"),
        F.min_by("tcp_window", F.when(win_ok, F.col("seq"))).alias(f"{prefix}_win"),
        F.min(F.when(win_ok, F.col("seq"))).alias(f"{prefix}_win_seq"),
        F.count(gap).alias(f"{prefix}_gn"),
        F.sum(gap).alias(f"{prefix}_gs"),
        F.max(gap).alias(f"{prefix}_gmax"),
        (F.coalesce(F.var_pop(gap), F.lit(0.0)) * F.count(gap)).alias(f"{prefix}_gm2"),
    ]


def chunk_stats(prepared: DataFrame) -> DataFrame:
    """One row of mergeable partial statistics per (flow unit, chunk)."""
    flags = F.coalesce(F.col("tcp_flags"), F.lit(0))
    aggs = [
        F.min("seq").alias("first_seq"),
        F.min_by(F.struct("sender_is_a", "is_synack", "same_ends"), "seq").alias("opening"),
        F.min_by("ts_us", "seq").alias("first_ts"),
        F.max_by("ts_us", "seq").alias("last_ts"),
        F.min("ts_us").alias("start_us"),
        F.max("ts_us").alias("end_us"),
        F.count(F.lit(1)).alias("n"),
        F.count("flow_gap").alias("fg_n"),
        F.sum("flow_gap").alias("fg_s"),
    ]
    aggs += [F.count_if(flags.bitwiseAND(bit) != 0).alias(f"{name}_count") for name, bit in FLAG_BITS]
    for prefix, flag in SIDES:
        aggs += _side_aggs(prefix, flag)
    return prepared.groupBy(*UNIT, "chunk").agg(*aggs)


def _with_boundaries(chunks: DataFrame) -> DataFrame:
    """Gaps across chunk boundaries and each chunk's share of the gap M2 per side."""
    before = Window.partitionBy(*UNIT).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*UNIT)
    df = chunks.withColumn("prev_last", F.last("last_ts", ignorenulls=True).over(before))
    df = df.withColumn("fg_b", _gap(F.col("first_ts"), F.col("prev_last")))
    df = df.withColumn("unit_opening", F.min_by("opening", "first_seq").over(whole))
    for p, _ in SIDES:
        df = df.withColumn(f"{p}_prev_last", F.last(f"{p}_last_ts", ignorenulls=True).over(before))
        b = _gap(F.col(f"{p}_first_ts"), F.col(f"{p}_prev_last"))
        df = df.withColumn(f"{p}_bgap", b)
        tot_n = F.sum(F.col(f"{p}_gn") + F.col(f"{p}_bgap").isNotNull().cast("long")).over(whole)
        tot_s = F.sum(F.coalesce(F.col(f"{p}_gs"), F.lit(0)) + F.coalesce(F.col(f"{p}_bgap"), F.lit(0))).over(whole)
        mean = F.try_divide(tot_s.cast("double"), tot_n.cast("double"))
        chunk_mean = F.try_divide(F.col(f"{p}_gs").cast("double"), F.col(f"{p}_gn").cast("double"))
        m2 = (F.col(f"{p}_gm2")
              + F.coalesce(F.col(f"{p}_gn") * F.pow(chunk_mean - mean, 2), F.lit(0.0))
              + F.coalesce(F.pow(F.col(f"{p}_bgap") - mean, 2), F.lit(0.0)))
        df = df.withColumn(f"{p}_m2c", m2)
    return df


def _source_is_a(opening: Column) -> Column:
    return (F.when(opening["same_ends"], F.lit(True))
             .when(opening["is_synack"], ~opening["sender_is_a"])
             .otherwise(opening["sender_is_a"]))


def unit_stats(prepared: DataFrame, idle_timeout_s: float | None = None, n_packets: int = 0) -> DataFrame:
    """One row per flow unit with both sides' totals, before orientation.

    The summaries are dealt out for ``n_packets``, as there may be one for each packet.
    """
    summaries = chunk_stats(prepared)
    if n_packets:
        summaries = summaries.repartition(tasks_for(prepared.sparkSession, n_packets), *KEY)
    return merge_units(merge_segments(summaries, idle_timeout_s))


def merge_units(summaries: DataFrame, resumable: bool = False) -> DataFrame:
    """Merge the chunk summaries of each flow unit into one row.

    A ``resumable`` row also has what it takes to merge it, as the first of its unit, with
    summaries of later packets.
    """
    df = _with_boundaries(summaries)
    aggs = [
        F.min_by("opening", "first_seq").alias("opening"),
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("n").alias("n"),
        (F.sum("fg_n") + F.count("fg_b")).alias("fg_n"),
        (F.coalesce(F.sum("fg_s"), F.lit(0)) + F.coalesce(F.sum("fg_b"), F.lit(0))).alias("fg_s"),
    ]
    aggs += [F.sum(f"{name}_count").alias(f"{name}_count") for name, _ in FLAG_BITS]
    for p, _ in SIDES:
        aggs += [
            F.sum(f"{p}_n").alias(f"{p}_n"),
            F.sum(f"{p}_bytes").alias(f"{p}_bytes"),
            F.sum(f"{p}_hdr").alias(f"{p}_hdr"),
            F.min(f"{p}_minlen").alias(f"{p}_minlen"),
            F.min_by(f"{p}_win", f"{p}_win_seq").alias(f"{p}_win"),
            (F.sum(f"{p}_gn") + F.count(f"{p}_bgap")).alias(f"{p}_gn"),
            (F.coalesce(F.sum(f"{p}_gs"), F.lit(0)) + F.coalesce(F.sum(f"{p}_bgap"), F.lit(0))).alias(f"{p}_gs"),
            F.greatest(F.max(f"{p}_gmax"), F.max(f"{p}_bgap")).alias(f"{p}_gmax"),
            F.sum(f"{p}_m2c").alias(f"{p}_m2"),
        ]
    if resumable:
        aggs += [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("chunk"))).alias(c) for c in ("last_ts", "a_last_ts", "b_last_ts")]
        aggs += [F.min(f"{p}_win_seq").alias(f"{p}_win_seq") for p, _ in SIDES] + [F.min("first_seq").alias("first_seq")]
    return df.groupBy(*UNIT).agg(*aggs)


def _oriented(units: DataFrame) -> DataFrame:
    """Choose forward and backward sides and name the flow."""
    src_a = _source_is_a(F.col("opening"))
    cols = [F.col(c) for c in UNIT] + [src_a.alias("source_is_a")]
    df = units.select(*cols, *[F.col(c) for c in units.columns if c not in UNIT])

    def pick(a: str, b: str) -> Column:
        return F.when(F.col("source_is_a"), F.col(a)).otherwise(F.col(b))

    out = [
        pick("a_ip", "b_ip").alias("src_ip"), pick("b_ip", "a_ip").alias("dst_ip"),
        pick("a_port", "b_port").alias("src_port"), pick("b_port", "a_port").alias("dst_port"),
    ]
    stats = ["n", "bytes", "hdr", "minlen", "win", "gn", "gs", "gmax", "m2"]
    for s in stats:
        out.append(pick(f"a_{s}", f"b_{s}").alias(f"fwd_{s}"))
        out.append(pick(f"b_{s}", f"a_{s}").alias(f"bwd_{s}"))
    keep = ["protocol", "segment", "start_us", "end_us", "n", "fg_n", "fg_s"] + [f"{n}_count" for n, _ in FLAG_BITS]
    df = df.select(*[F.col(c) for c in keep], *out)
    flow_id = F.concat(F.col("src_ip"), F.lit(":"), F.col("src_port").cast("string"), F.lit("-"),
                       F.col("dst_ip"), F.lit(":"), F.col("dst_port").cast("string"), F.lit("-"),
                       F.col("protocol"))
    return df.withColumn("flow_id", flow_id)


def oriented_flows(packets: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
                   idle_timeout_s: float | None = None) -> DataFrame:
    """Internal per-flow table with forward/backward totals, one row per flow unit."""
    prepared, n_packets = prepare_and_size(packets, rows_per_chunk, idle_timeout_s)
    return _oriented(unit_stats(prepared, idle_timeout_s, n_packets))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def aggregate_flows(packets: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per-flow counters with oriented endpoints; flows never expire."""
    f = oriented_flows(packets, rows_per_chunk)
    return _counters(f).drop("segment")


def _ts(name: str) -> Column:
    return F.timestamp_micros(F.col(name))


def _counters(f: DataFrame) -> DataFrame:
    ts = _ts
    return f.select(
        "flow_id", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "segment",
        ts("start_us").alias("start_ts"), ts("end_us").alias("end_ts"),
        (F.col("end_us") - F.col("start_us")).alias("duration_us"),
        F.coalesce(F.col("fwd_n"), F.lit(0)).cast("long").alias("fwd_packets"),
        F.coalesce(F.col("bwd_n"), F.lit(0)).cast("long").alias("bwd_packets"),
        F.coalesce(F.col("fwd_bytes"), F.lit(0)).cast("long").alias("fwd_bytes"),
        F.coalesce(F.col("bwd_bytes"), F.lit(0)).cast("long").alias("bwd_bytes"),
        F.coalesce(F.col("fwd_hdr"), F.lit(0)).cast("long").alias("fwd_header_bytes"),
        F.coalesce(F.col("bwd_hdr"), F.lit(0)).cast("long").alias("bwd_header_bytes"),
        *[F.col(f"{n}_count").cast("long").alias(f"{n}_count") for n, _ in FLAG_BITS],
        F.coalesce(F.col("fwd_win"), F.lit(-1)).cast("int").alias("init_win_fwd"),
        F.coalesce(F.col("bwd_win"), F.lit(-1)).cast("int").alias("init_win_bwd"),
    )


def _feature_columns(f: DataFrame) -> list[Column]:
    n = F.col("n")
    dur_s = (F.col("end_us") - F.col("start_us")) / F.lit(1_000_000.0)
    fwd_n, bwd_n = F.coalesce(F.col("fwd_n"), F.lit(0)), F.coalesce(F.col("bwd_n"), F.lit(0))
    total_bytes = F.coalesce(F.col("fwd_bytes"), F.lit(0)) + F.coalesce(F.col("bwd_bytes"), F.lit(0))
    mean_len = _ratio(total_bytes, n)
    fwd_mean = _ratio(F.col("fwd_bytes"), fwd_n)
    exprs = {
        "min_packet_length": F.least(F.col("fwd_minlen"), F.col("bwd_minlen")),
        "inbound": F.col("inbound"),
        "fwd_packet_length_min": F.col("fwd_minlen"),
        "fwd_packet_length_mean": fwd_mean,
        "avg_fwd_segment_size": fwd_mean,
        "average_packet_size": mean_len,
        "bwd_iat_max": F.col("bwd_gmax"),
        "bwd_packets_s": F.when(dur_s > 0, _ratio(bwd_n, dur_s)),
        "packet_length_mean": mean_len,
        "bwd_header_length": F.col("bwd_hdr"),
        "urg_flag_count": F.col("urg_count"),
        "total_backward_packets": bwd_n,
        "fwd_iat_std": F.sqrt(_ratio(F.col("fwd_m2"), F.col("fwd_gn"))),
        "down_up_ratio": _ratio(bwd_n, fwd_n),
        "fwd_iat_mean": _ratio(F.col("fwd_gs"), F.col("fwd_gn")),
        "flow_iat_mean": _ratio(F.col("fg_s"), F.col("fg_n")),
        "ack_flag_count": F.col("ack_count"),
        "init_win_bytes_forward": F.coalesce(F.col("fwd_win"), F.lit(-1)),
        "bwd_iat_mean": _ratio(F.col("bwd_gs"), F.col("bwd_gn")),
        "init_win_bytes_backward": F.coalesce(F.col("bwd_win"), F.lit(-1)),
    }
    return [finite_or_zero(exprs[c].cast("double")).alias(c) for c in FEATURE_COLUMNS]


def flows_with_features(packets: DataFrame, subnets: DataFrame,
                        rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
                        idle_timeout_s: float | None = None, networks: list | None = None) -> DataFrame:
    """Counters and the 20 features per flow unit, with endpoints and packet_count."""
    f = tag_inbound(oriented_flows(packets, rows_per_chunk, idle_timeout_s), subnets, "dst_ip", networks=networks)
    return f.select(
        "flow_id", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "segment",
        F.timestamp_micros(F.col("start_us")).alias("start_ts"),
        F.timestamp_micros(F.col("end_us")).alias("end_ts"),
        (F.col("end_us") - F.col("start_us")).alias("duration_us"),
        F.col("n").cast("long").alias("packet_count"),
        *_feature_columns(f),
    )


def flow_features(packets: DataFrame, subnets: DataFrame,
                  rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The detector's 20 ordered features per flow; flows never expire."""
    return flows_with_features(packets, subnets, rows_per_chunk).select("flow_id", *FEATURE_COLUMNS)


def inbound_flow_features(packets: DataFrame, subnets: DataFrame,
                          rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Flows entering a monitored subnet, with endpoints, packet count and features.

    The subnet test runs once per flow: testing every packet before the shuffle costs
    more than it saves.
    """
    f = flows_with_features(packets, subnets, rows_per_chunk)
    return (f.where(F.col("inbound") == 1.0)
             .select("flow_id", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
                     "packet_count", *FEATURE_COLUMNS))


def split_idle_flows(packets: DataFrame, subnets: DataFrame, idle_timeout_s: float = 120.0,
                     rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Flows cut after ``idle_timeout_s`` idle seconds; each segment is oriented afresh."""
    f = flows_with_features(packets, subnets, rows_per_chunk, idle_timeout_s)
    return f.select("flow_id", "segment", "start_ts", "end_ts", "packet_count", *FEATURE_COLUMNS)


def _packet_level(packets: DataFrame, rows_per_chunk: int | None) -> DataFrame:
    prepared = prepare_packets(packets, rows_per_chunk)
    carry = _with_boundaries(chunk_stats(prepared)).select(
        *UNIT, "chunk", "prev_last", "a_prev_last", "b_prev_last",
        _source_is_a(F.col("unit_opening")).alias("source_is_a"))
    df = prepared.join(carry, UNIT + ["chunk"], "left")
    side_prev = F.when(F.col("side"), F.col("a_prev_last")).otherwise(F.col("b_prev_last"))
    src_ip = F.when(F.col("source_is_a"), F.col("a_ip")).otherwise(F.col("b_ip"))
    dst_ip = F.when(F.col("source_is_a"), F.col("b_ip")).otherwise(F.col("a_ip"))
    src_port = F.when(F.col("source_is_a"), F.col("a_port")).otherwise(F.col("b_port"))
    dst_port = F.when(F.col("source_is_a"), F.col("b_port")).otherwise(F.col("a_port"))
    flow_id = F.concat(src_ip, F.lit(":"), src_port.cast("string"), F.lit("-"), dst_ip, F.lit(":"),
                       dst_port.cast("string"), F.lit("-"), F.col("protocol"))
    return df.select(
        "seq", "ts", flow_id.alias("flow_id"),
        (F.col("side") == F.col("source_is_a")).alias("is_forward"),
        F.coalesce(F.col("flow_gap"), _gap(F.col("ts_us"), F.col("prev_last"))).alias("flow_iat_us"),
        F.coalesce(F.col("dir_gap"), _gap(F.col("ts_us"), side_prev)).alias("dir_iat_us"),
    )


def orient_packets(packets: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every packet with its oriented flow id and direction."""
    return _packet_level(packets, rows_per_chunk).select("seq", "ts", "flow_id", "is_forward")


def packet_iats(packets: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every packet's gap to the previous packet of its flow and of its flow direction."""
    return _packet_level(packets, rows_per_chunk).select("seq", "flow_id", "is_forward", "flow_iat_us", "dir_iat_us")

"""The 20 detector features from flow summaries that carry per-packet arrays.

All statistics are array higher-order functions evaluated row by row, so the job
is a single projection with no shuffle besides the distinct-address subnet test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.ip import let
from flowlens.functions.numeric import finite_or_zero
from flowlens.operators.inbound import tag_inbound
from flowlens.schemas import FEATURE_COLUMNS

DEFAULT_SUMMARY_DST = "192.168.1.1"


def _values(col: str, element: str) -> Column:
    arr = F.coalesce(F.col(col), F.array().cast(f"array<{element}>"))
    return F.filter(arr, lambda x: x.isNotNull()).cast("array<double>")


def _mean(arr: Column) -> Column:
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def _pop_std(arr: Column) -> Column:
    def with_mean(m: Column) -> Column:
        ss = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))
        return F.when(F.size(arr) > 0, F.sqrt(ss / F.size(arr)))
    return let(_mean(arr), with_mean)


def features_from_arrays(summaries: DataFrame, subnets: DataFrame) -> DataFrame:
    """One row per summary_id with the 20 features; absent fields take their defaults."""
    base = summaries.select(
        "summary_id",
        F.coalesce(F.col("dst_ip"), F.lit(DEFAULT_SUMMARY_DST)).alias("_dst"),
        _values("fwd_packet_lengths", "int").alias("_fwd"),
        _values("bwd_packet_lengths", "int").alias("_bwd"),
        _values("fwd_iats_us", "double").alias("_fiat"),
        _values("bwd_iats_us", "double").alias("_biat"),
        _values("flow_iats_us", "double").alias("_aiat"),
        F.coalesce(F.col("total_fwd_packets"), F.size(F.coalesce(F.col("fwd_packet_lengths"),
                                                                  F.array()))).cast("double").alias("_nf"),
        F.coalesce(F.col("total_bwd_packets"), F.size(F.coalesce(F.col("bwd_packet_lengths"),
                                                                  F.array()))).cast("double").alias("_nb"),
        F.coalesce(F.col("duration_seconds"), F.lit(0.0)).alias("_dur"),
        F.coalesce(F.col("bwd_header_length"), F.lit(0)).cast("double").alias("_bhdr"),
        F.coalesce(F.col("urg_flag_count"), F.lit(0)).cast("double").alias("_urg"),
        F.coalesce(F.col("ack_flag_count"), F.lit(0)).cast("double").alias("_ack"),
        F.coalesce(F.col("init_win_bytes_fwd"), F.lit(0)).cast("double").alias("_wf"),
        F.coalesce(F.col("init_win_bytes_bwd"), F.lit(0)).cast("double").alias("_wb"),
    )
    tagged = tag_inbound(base, subnets, "_dst")
    all_len = F.concat(F.col("_fwd"), F.col("_bwd"))
    fwd_mean = _mean(F.col("_fwd"))
    all_mean = _mean(all_len)
    exprs = {
        "min_packet_length": F.array_min(all_len),
        "inbound": F.col("inbound"),
        "fwd_packet_length_min": F.array_min(F.col("_fwd")),
        "fwd_packet_length_mean": fwd_mean,
        "avg_fwd_segment_size": fwd_mean,
        "average_packet_size": all_mean,
        "bwd_iat_max": F.array_max(F.col("_biat")),
        "bwd_packets_s": F.when(F.col("_dur") > 0, F.col("_nb") / F.col("_dur")),
        "packet_length_mean": all_mean,
        "bwd_header_length": F.col("_bhdr"),
        "urg_flag_count": F.col("_urg"),
        "total_backward_packets": F.col("_nb"),
        "fwd_iat_std": _pop_std(F.col("_fiat")),
        "down_up_ratio": F.when(F.col("_nf") > 0, F.col("_nb") / F.col("_nf")),
        "fwd_iat_mean": _mean(F.col("_fiat")),
        "flow_iat_mean": _mean(F.col("_aiat")),
        "ack_flag_count": F.col("_ack"),
        "init_win_bytes_forward": F.col("_wf"),
        "bwd_iat_mean": _mean(F.col("_biat")),
        "init_win_bytes_backward": F.col("_wb"),
    }
    return tagged.select("summary_id", *[finite_or_zero(exprs[c].cast("double")).alias(c) for c in FEATURE_COLUMNS])

"""Decode raw Ethernet frames into packet rows with Spark SQL byte arithmetic.

Each frame is hex-encoded once; every header field is then a fixed-offset
substring converted from hex, so decoding is one projection with no Python.
The hex text and header offsets are bound once per row, since the skip filter
would otherwise repeat the encoding for every field it reads.  IPv4 only; other EtherTypes and frames cut off
before their headers end are skipped and counted by reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.ip import let

ETHERNET_HEADER = 14
ETHERTYPE_IPV4 = "0800"
PROTOCOL_NAMES = {6: "TCP", 17: "UDP", 1: "ICMP"}


def _byte(hexed: Column, offset: Column | int, count: int = 1) -> Column:
    """Unsigned big-endian integer of ``count`` bytes at 0-based ``offset``."""
    start = (F.lit(offset) if isinstance(offset, int) else offset) * 2 + 1
    return F.conv(F.substring(hexed, start, F.lit(2 * count)), 16, 10).cast("long")


def _dotted(hexed: Column, offset: int) -> Column:
    return F.concat_ws(".", *[_byte(hexed, offset + i).cast("string") for i in range(4)])


def _decoded(frame: Column) -> Column:
    """struct of decoded packet fields and ``skip_reason`` for one frame, hex-encoding it once."""
    ip = ETHERNET_HEADER

    def with_hex(h: Column) -> Column:
        head = F.struct(F.octet_length(frame).alias("len"), F.substring(h, 25, 4).alias("etype"),
                        (_byte(h, ip).bitwiseAND(0x0F) * 4).cast("int").alias("ihl4"),
                        _byte(h, ip + 9).cast("int").alias("proto"))

        def with_head(s: Column) -> Column:
            t = F.lit(ip) + s["ihl4"]
            doff4 = ((_byte(h, t + 12) / 16).cast("int") * 4).cast("int")

            def with_offset(d: Column) -> Column:
                n, proto = s["len"], s["proto"]
                is_tcp, is_udp, is_icmp = proto == 6, proto == 17, proto == 1
                whole_ip = (s["etype"] == ETHERTYPE_IPV4) & (n >= ip + 20) & (s["ihl4"] >= 20) & (n >= t)
                tcp_ok = (n >= t + 20) & (d >= 20) & (n >= t + d)
                transport_ok = F.when(is_tcp, tcp_ok).when(is_udp | is_icmp, n >= t + 8).otherwise(F.lit(True))
                reason = (F.when(s["etype"] != ETHERTYPE_IPV4, F.lit("not IPv4"))
                           .when(~whole_ip, F.lit("truncated IPv4 header"))
                           .when(~transport_ok, F.lit("truncated transport header")))
                ports = is_tcp | is_udp
                protocol = F.when(is_tcp, "TCP").when(is_udp, "UDP").when(is_icmp, "ICMP").otherwise("OTHER")
                header = s["ihl4"] + F.when(is_tcp, d).when(is_udp | is_icmp, F.lit(8)).otherwise(F.lit(0))
                return F.struct(
                    _dotted(h, ip + 12).alias("src_ip"), _dotted(h, ip + 16).alias("dst_ip"),
                    F.when(ports, _byte(h, t, 2)).otherwise(F.lit(0)).cast("int").alias("src_port"),
                    F.when(ports, _byte(h, t + 2, 2)).otherwise(F.lit(0)).cast("int").alias("dst_port"),
                    protocol.alias("protocol"), n.cast("int").alias("length"), header.cast("int").alias("header_length"),
                    F.when(is_tcp, _byte(h, t + 13).bitwiseAND(0x3F)).cast("int").alias("tcp_flags"),
                    F.when(is_tcp, _byte(h, t + 14, 2)).cast("int").alias("tcp_window"),
                    reason.alias("skip_reason"))

            return let(doff4, with_offset)

        return let(head, with_head)

    return let(F.hex(frame), with_hex)


def decode_with_reason(frames: DataFrame) -> DataFrame:
    """Every frame with decoded fields and ``skip_reason`` (null for decoded packets)."""
    return frames.select("seq", "ts", _decoded(F.col("frame")).alias("_d")).select("seq", "ts", "_d.*")


def decode_frames(frames: DataFrame) -> DataFrame:
    """Packet rows for the IPv4 frames that hold their whole headers."""
    return decode_with_reason(frames).where(F.col("skip_reason").isNull()).drop("skip_reason")


def frame_skips(frames: DataFrame) -> DataFrame:
    """Count of skipped frames per reason."""
    return (decode_with_reason(frames).where(F.col("skip_reason").isNotNull())
            .groupBy("skip_reason").agg(F.count(F.lit(1)).alias("frames")))

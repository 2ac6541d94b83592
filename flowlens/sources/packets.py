"""Packet rows as handed to flow assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schemas import PACKET_SCHEMA
from flowlens.sources.tables import read_table

# Defaults for missing packet fields.
PACKET_DEFAULTS = {
    "src_ip": "0.0.0.0",
    "dst_ip": "0.0.0.0",
    "src_port": 0,
    "dst_port": 0,
    "protocol": "TCP",
    "length": 64,
    "header_length": 40,
}


def read_packets(spark: SparkSession, root: str, name: str = "packets") -> DataFrame:
    """Read a packet table with the explicit packet schema."""
    return read_table(spark, root, name, PACKET_SCHEMA)


def normalize_packets(packets: DataFrame) -> DataFrame:
    """Fill defaults and drop rows without a capture time.

    Text is kept exactly as given; flags and window stay null when null, and a
    window of 0 stays 0.  Repeated rows stay repeated.
    """
    cols = []
    for field in PACKET_SCHEMA.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in PACKET_DEFAULTS:
            c = F.coalesce(c, F.lit(PACKET_DEFAULTS[field.name]).cast(field.dataType))
        cols.append(c.alias(field.name))
    return packets.where(F.col("ts").isNotNull()).select(*cols)


def rejected_packets(packets: DataFrame) -> DataFrame:
    """Rows that normalization rejects: those without a capture time."""
    return packets.where(F.col("ts").isNull()).withColumn("reason", F.lit("missing capture time"))


def packet_counts(packets: DataFrame) -> DataFrame:
    """One row: packets kept and rejected by normalization."""
    return packets.agg(F.count_if(F.col("ts").isNotNull()).alias("packets"),
                       F.count_if(F.col("ts").isNull()).alias("rejected_packets"))

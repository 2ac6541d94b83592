"""Schemas, canonical feature order and display names."""

from __future__ import annotations

from pyspark.sql import types as T

# The detector's 20 inputs in model order: (display name, column name).
FEATURES = [
    ("Min Packet Length", "min_packet_length"),
    ("Inbound", "inbound"),
    ("Fwd Packet Length Min", "fwd_packet_length_min"),
    ("Fwd Packet Length Mean", "fwd_packet_length_mean"),
    ("Avg Fwd Segment Size", "avg_fwd_segment_size"),
    ("Average Packet Size", "average_packet_size"),
    ("Bwd IAT Max", "bwd_iat_max"),
    ("Bwd Packets/s", "bwd_packets_s"),
    ("Packet Length Mean", "packet_length_mean"),
    ("Bwd Header Length", "bwd_header_length"),
    ("URG Flag Count", "urg_flag_count"),
    ("Total Backward Packets", "total_backward_packets"),
    ("Fwd IAT Std", "fwd_iat_std"),
    ("Down/Up Ratio", "down_up_ratio"),
    ("Fwd IAT Mean", "fwd_iat_mean"),
    ("Flow IAT Mean", "flow_iat_mean"),
    ("ACK Flag Count", "ack_flag_count"),
    ("Init_Win_bytes_forward", "init_win_bytes_forward"),
    ("Bwd IAT Mean", "bwd_iat_mean"),
    ("Init_Win_bytes_backward", "init_win_bytes_backward"),
]
FEATURE_COLUMNS = [name for _, name in FEATURES]
FEATURE_DISPLAY = [display for display, _ in FEATURES]

# TCP flag bits as carried in packets.tcp_flags.
FIN, SYN, RST, PSH, ACK, URG = 1, 2, 4, 8, 16, 32

PACKET_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("header_length", T.IntegerType()),
    T.StructField("tcp_flags", T.IntegerType()),
    T.StructField("tcp_window", T.IntegerType()),
])

FRAME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("frame", T.BinaryType()),
])

TRAFFIC_COLUMNS = [
    "id", "timestamp", "source_ip", "destination_ip", "source_port", "destination_port",
    "protocol", "flow_duration", "packet_count", "prediction", "risk_level", "confidence",
    "source_type",
]

TRAFFIC_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("destination_ip", T.StringType()),
    T.StructField("source_port", T.IntegerType()),
    T.StructField("destination_port", T.IntegerType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("flow_duration", T.DoubleType()),
    T.StructField("packet_count", T.LongType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("source_type", T.StringType()),
])

ALERT_COLUMNS = [
    "id", "timestamp", "alert_type", "risk_level", "message", "source_ip",
    "destination_ip", "status", "record_id",
]

ALERT_SCHEMA = ("id bigint, timestamp timestamp, alert_type string, risk_level string, message string, source_ip string, "
                "destination_ip string, status string, record_id bigint")

ALERT_UPDATE_SCHEMA = T.StructType([
    T.StructField("update_seq", T.LongType()),
    T.StructField("alert_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Identifier columns of a labelled flow export; everything else but the label is a feature.
IDENTIFIER_COLUMNS = [
    "row_index", "flow_id", "source_ip", "source_port", "destination_ip",
    "destination_port", "protocol", "timestamp",
]

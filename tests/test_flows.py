"""Flow assembly checked against a packet-at-a-time restatement and golden flows."""

from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.operators import flows as ops
from flowlens.schemas import FEATURE_COLUMNS, PACKET_SCHEMA
from flowlens.sources.packets import normalize_packets, read_packets
from flowlens.sources.tables import read_table
from tests import brute_force as bf
from tests.conftest import data_dir

T0 = datetime(2026, 11, 2, 8, 0, tzinfo=timezone.utc)


def _load(spark, scale):
    root = data_dir(scale)
    packets = read_packets(spark, root)
    subnets = read_table(spark, root, "monitored_subnets")
    return packets, subnets


def _expected(spark, scale, timeout=None):
    root = data_dir(scale)
    pdf = pd.read_parquet(f"{root}/packets.parquet")
    nets = bf.parse_subnets(pd.read_parquet(f"{root}/monitored_subnets.parquet")["cidr"].tolist())
    flows, per_packet = bf.assemble(pdf, timeout)
    rows = {}
    for f in flows:
        rows[(f.flow_id(), f.segment)] = bf.features(f, nets) | {"packet_count": len(f.times)}
    return rows, per_packet


def _compare(actual_rows, expected):
    assert len(actual_rows) == len(expected)
    for key, row in actual_rows.items():
        exp = expected[key]
        for c in FEATURE_COLUMNS + ["packet_count"]:
            assert row[c] == pytest.approx(exp[c], rel=1e-9, abs=1e-6), (key, c)


@pytest.mark.parametrize("scale,chunk", [("sf0.01", ops.DEFAULT_ROWS_PER_CHUNK), ("sf0.01", 997), ("odd", 1500)])
def test_flow_features_match_packet_walk(spark, scale, chunk):
    packets, subnets = _load(spark, scale)
    df = ops.flows_with_features(normalize_packets(packets), subnets, rows_per_chunk=chunk)
    actual = {(r["flow_id"], r["segment"]): r.asDict() for r in df.collect()}
    expected, _ = _expected(spark, scale)
    _compare(actual, expected)


@pytest.mark.parametrize("chunk", [ops.DEFAULT_ROWS_PER_CHUNK, 700])
def test_idle_split_matches_packet_walk(spark, chunk):
    packets, subnets = _load(spark, "sf0.01")
    df = ops.split_idle_flows(normalize_packets(packets), subnets, 120.0, rows_per_chunk=chunk)
    actual = {(r["flow_id"], r["segment"]): r.asDict() for r in df.collect()}
    expected, _ = _expected(spark, "sf0.01", 120.0)
    _compare(actual, expected)


def test_packet_gaps_and_direction_with_chunks(spark):
    packets, _ = _load(spark, "sf0.01")
    norm = normalize_packets(packets)
    _, per_packet = _expected(spark, "sf0.01")
    exp = {}
    for seq, f, i in per_packet:
        prev_flow = f.times[i - 1] if i > 0 else None
        same = [t for t, d in zip(f.times[:i], f.dirs[:i]) if d == f.dirs[i]]
        exp.setdefault(seq, []).append((
            f.flow_id(), f.dirs[i],
            None if prev_flow is None else max(0, f.times[i] - prev_flow),
            None if not same else max(0, f.times[i] - same[-1])))
    for chunk in (ops.DEFAULT_ROWS_PER_CHUNK, 1000):
        got = {}
        for r in ops.packet_iats(norm, rows_per_chunk=chunk).collect():
            got.setdefault(r["seq"], []).append((r["flow_id"], r["is_forward"], r["flow_iat_us"], r["dir_iat_us"]))
        assert set(got) == set(exp)
        for seq in exp:
            assert sorted(got[seq], key=str) == sorted(exp[seq], key=str), seq


def _packets_df(spark, rows):
    data = []
    for i, (src, sport, dst, dport, proto, ms, length, flags, win) in enumerate(rows):
        data.append((i + 1, T0 + timedelta(milliseconds=ms), src, dst, sport, dport, proto, length,
                     40 if proto == "TCP" else 28, flags, win))
    return spark.createDataFrame(data, PACKET_SCHEMA)


def _golden(spark, rows, cidr="10.0.0.0/8"):
    subnets = spark.createDataFrame([(1, cidr)], "subnet_id long, cidr string")
    out = ops.flow_features(_packets_df(spark, rows), subnets).collect()
    assert len(out) == 1
    return out[0]


C, S = ("192.168.1.100", 54321), ("10.0.0.1", 443)


def _tcp(a, b, ms, length, flags, win):
    return (a[0], a[1], b[0], b[1], "TCP", ms, length, flags, win)


def test_golden_handshake_flow(spark):
    r = _golden(spark, [
        _tcp(C, S, 0, 64, 2, 65535), _tcp(S, C, 20, 64, 18, 28960),
        _tcp(C, S, 50, 512, 24, None), _tcp(S, C, 100, 1420, 16, None)])
    assert r["flow_id"] == "192.168.1.100:54321-10.0.0.1:443-TCP"
    assert (r["min_packet_length"], r["inbound"], r["fwd_packet_length_mean"]) == (64, 1, 288)
    assert r["average_packet_size"] == 515 and r["bwd_iat_max"] == 80000 and r["bwd_packets_s"] == 20
    assert r["bwd_header_length"] == 80 and r["total_backward_packets"] == 2 and r["fwd_iat_std"] == 0
    assert r["down_up_ratio"] == 1 and r["fwd_iat_mean"] == 50000
    assert r["flow_iat_mean"] == pytest.approx(33333.333, rel=1e-6)
    assert r["ack_flag_count"] == 3 and r["init_win_bytes_forward"] == 65535
    assert r["bwd_iat_mean"] == 80000 and r["init_win_bytes_backward"] == 28960


def test_golden_demo_flow(spark):
    c = ("192.168.1.105", 51234)
    r = _golden(spark, [
        _tcp(c, S, 0, 64, 2, 65535), _tcp(S, c, 20, 64, 18, 28960), _tcp(c, S, 30, 64, 16, None),
        _tcp(S, c, 80, 1420, 24, None), _tcp(S, c, 90, 1420, 16, None), _tcp(c, S, 100, 64, 16, None)])
    assert r["average_packet_size"] == 516 and r["bwd_iat_max"] == 60000 and r["bwd_packets_s"] == 30
    assert r["fwd_iat_std"] == 20000 and r["fwd_iat_mean"] == 50000 and r["flow_iat_mean"] == 20000
    assert r["ack_flag_count"] == 5 and r["bwd_iat_mean"] == 35000 and r["bwd_header_length"] == 120


def test_golden_single_udp_and_zero_duration(spark):
    r = _golden(spark, [("10.0.0.5", 1234, "10.0.0.1", 53, "UDP", 0, 75, None, None)])
    assert r["init_win_bytes_forward"] == -1 and r["init_win_bytes_backward"] == -1
    assert r["inbound"] == 1 and r["bwd_packets_s"] == 0 and r["flow_iat_mean"] == 0
    a, b = ("192.168.1.2", 5000), ("192.168.1.1", 8080)
    r = _golden(spark, [_tcp(a, b, 0, 100, None, None), _tcp(b, a, 0, 200, None, None),
                        _tcp(a, b, 0, 300, None, None)])
    assert r["down_up_ratio"] == 0.5 and r["bwd_packets_s"] == 0 and r["fwd_packet_length_mean"] == 200


def test_orientation_rules(spark):
    synack_first = _golden(spark, [_tcp(S, C, 0, 64, 18, 100), _tcp(C, S, 5, 64, 16, 200)])
    assert synack_first["flow_id"].startswith("192.168.1.100:54321-")
    assert synack_first["init_win_bytes_forward"] == 200 and synack_first["init_win_bytes_backward"] == 100
    lone = _golden(spark, [_tcp(S, C, 0, 64, 18, 100)])
    assert lone["total_backward_packets"] == 1 and lone["fwd_packet_length_min"] == 0
    mid = _golden(spark, [_tcp(S, C, 0, 64, 24, None), _tcp(C, S, 5, 64, 16, None)])
    assert mid["flow_id"].startswith("10.0.0.1:443-")
    zero = _golden(spark, [_tcp(C, S, 0, 64, 2, 0), _tcp(S, C, 5, 64, 18, 0)])
    assert zero["init_win_bytes_forward"] == 0 and zero["init_win_bytes_backward"] == 0


def test_same_endpoints_opening_synack_is_backward(spark):
    h = ("10.0.0.9", 7000)
    r = _golden(spark, [_tcp(h, h, 0, 100, 18, 11), _tcp(h, h, 10, 200, 16, 22), _tcp(h, h, 30, 300, 16, 33)])
    assert r["total_backward_packets"] == 1 and r["fwd_packet_length_min"] == 200
    assert r["init_win_bytes_forward"] == 22 and r["init_win_bytes_backward"] == 11
    assert r["fwd_iat_mean"] == 20000


def test_out_of_order_arrival(spark):
    r = _golden(spark, [_tcp(C, S, 0, 64, 2, 1), _tcp(C, S, 30, 64, 16, None), _tcp(C, S, 10, 64, 16, None)])
    assert r["fwd_iat_mean"] == 15000 and r["flow_iat_mean"] == 15000


@pytest.mark.parametrize("query", [ops.flow_features, ops.split_idle_flows])
def test_packets_are_read_and_dealt_out_once(spark, query):
    packets, subnets = _load(spark, "sf0.001")
    plan = query(normalize_packets(packets), subnets)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
    # Packets by flow and chunk, then one summary for each of those by flow.
    assert plan.count("Exchange hashpartitioning(protocol") == 2


def test_inbound_flows_are_those_into_monitored_subnets(spark):
    packets, subnets = _load(spark, "odd")
    norm = normalize_packets(packets)
    fast = ops.inbound_flow_features(norm, subnets).toPandas().sort_values("flow_id").reset_index(drop=True)
    full = ops.flows_with_features(norm, subnets).toPandas().sort_values("flow_id")
    nets = bf.parse_subnets([r.cidr for r in subnets.collect()])
    full = full[[bf.inbound(address, nets) == 1.0 for address in full["dst_ip"]]][fast.columns].reset_index(drop=True)
    assert len(fast) > 0
    pd.testing.assert_frame_equal(fast, full, check_dtype=False)


def test_same_endpoint_flood_is_chunked_and_exact(spark):
    h = ("10.0.0.9", 7000)
    rows = [_tcp(h, h, 0, 100, 18, 11)] + [_tcp(h, h, 10 + 5 * i, 200 + i, 16, 22 + i) for i in range(60)]
    other = [_tcp(C, S, 3 * i, 64, 16, 5) for i in range(40)]
    packets = _packets_df(spark, rows + other)
    subnets = spark.createDataFrame([(1, "10.0.0.0/8")], "subnet_id long, cidr string")
    chunked = {r["flow_id"]: r.asDict() for r in ops.flow_features(packets, subnets, rows_per_chunk=7).collect()}
    whole = {r["flow_id"]: r.asDict() for r in ops.flow_features(packets, subnets, rows_per_chunk=None).collect()}
    assert chunked.keys() == whole.keys()
    for k in whole:
        for c in FEATURE_COLUMNS:
            assert chunked[k][c] == pytest.approx(whole[k][c], rel=1e-12, abs=1e-9), (k, c)
    flood = chunked["10.0.0.9:7000-10.0.0.9:7000-TCP"]
    assert flood["total_backward_packets"] == 1 and flood["init_win_bytes_backward"] == 11
    prepared = ops.prepare_packets(packets, rows_per_chunk=7)
    assert prepared.where(F.col("same_ends")).select("chunk").distinct().count() > 1


def test_more_packets_fill_more_tasks(spark, monkeypatch):
    packets = normalize_packets(read_packets(spark, data_dir("sf0.001")))
    monkeypatch.setattr(ops, "PACKETS_PER_TASK", 50)
    assert ops.prepare_packets(packets).rdd.getNumPartitions() == -(-packets.count() // 50)


def test_no_flow_brings_more_packets_to_a_task_than_it_should_sort(spark):
    n = 2 * ops.PACKETS_PER_TASK + 1
    flood = {"seq": F.col("id"), "ts": F.timestamp_millis("id"), "src_ip": F.lit("192.0.2.1"), "dst_ip": F.lit("10.0.0.1"), "src_port": F.lit(53), "dst_port": F.lit(9)}
    packets = normalize_packets(spark.range(n).select(*[flood.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PACKET_SCHEMA]))
    chunks = [r["count"] for r in ops.prepare_packets(packets).groupBy("chunk").count().collect()]
    assert sum(chunks) == n and max(chunks) <= ops.PACKETS_PER_TASK


def test_more_packets_deal_summaries_to_more_tasks(spark, monkeypatch):
    packets, subnets = _load(spark, "sf0.001")
    monkeypatch.setattr(ops, "PACKETS_PER_TASK", 50)
    tasks = -(-normalize_packets(packets).count() // 50)
    plan = ops.flow_features(normalize_packets(packets), subnets)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f", {tasks}), REPARTITION_BY_NUM") == 2

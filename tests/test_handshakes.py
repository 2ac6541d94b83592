"""Half-open handshakes against a loop that keeps each attempt's state. The packets are made up for the test."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from flowlens.operators.handshakes import syn_backlog
from flowlens.schemas import ACK, PACKET_SCHEMA, PSH, RST, SYN
from flowlens.sources.packets import normalize_packets

START = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
PATIENCE = 120


def packet(seq, second, src, dst, flags, protocol="TCP"):
    return seq, START + timedelta(seconds=second), src, dst, 5000, 5000, protocol, 60, 40, flags, 0


def counted(packets):
    """Attempts per server as (server, begin, end, how), found packet by packet."""
    attempts, half_open = [], {}

    def close(pair, at, how):
        begin, last = half_open.pop(pair)
        attempts.append((pair[1], begin, last + PATIENCE if how == "abandoned" else at, how))

    for seq, ts, src, dst, _, _, protocol, _, _, flags, _ in sorted(set(packets), key=lambda p: (p[1], p[0])):
        if protocol != "TCP" or flags is None:
            continue
        now = (ts - START).total_seconds()
        for pair in [p for p, (_, last) in half_open.items() if now >= last + PATIENCE]:
            close(pair, now, "abandoned")
        if flags & RST:
            for pair in {(src, dst), (dst, src)} & set(half_open):
                close(pair, now, "reset")
        elif flags & SYN and not flags & ACK:
            half_open[src, dst] = half_open.get((src, dst), (now,))[0], now
        elif flags & ACK and not flags & SYN and (src, dst) in half_open:
            close((src, dst), now, "completed")
    for pair in list(half_open):
        close(pair, None, "abandoned")
    found = {}
    for server in {a[0] for a in attempts}:
        own = [a for a in attempts if a[0] == server]
        moments = sorted({a[1] for a in own})
        peak, sooner = max((sum(a[1] <= t < a[2] for a in own), -t) for t in moments)
        how = [sum(a[3] == h for a in own) for h in ("completed", "reset", "abandoned")]
        found[server] = (len(own), *how, peak, (START + timedelta(seconds=-sooner)).replace(tzinfo=None) if peak else None)
    return found


def measured(spark, packets):
    rows = syn_backlog(normalize_packets(spark.createDataFrame(packets, PACKET_SCHEMA))).toPandas()
    assert (rows.server_port == 5000).all() and rows.server_ip.is_unique
    moment = lambda t: None if t is None or t != t else t.to_pydatetime().replace(tzinfo=None)
    return {r.server_ip: (r.attempts, r.completed, r.reset, r.abandoned, r.peak_half_open, moment(r.peak_ts)) for r in rows.itertuples()}


def test_backlog_equals_a_loop_over_packets(spark):
    draw = random.Random(4)
    hosts = ["10.0.0.1", "10.0.0.2", "10.0.0.3", "10.0.0.4"]
    packets = [packet(seq, draw.choice([draw.randint(0, 4000), draw.randint(0, 300)]), *draw.sample(hosts, 2),
                      draw.choice([SYN, SYN, SYN | PSH, SYN | ACK, ACK, RST, RST | SYN, PSH, None])) for seq in range(900)]
    packets += packets[::7]
    expected = counted(packets)
    assert all(min(row[:5]) > 0 for row in expected.values())
    assert measured(spark, packets) == expected


def test_a_tie_with_giving_up_and_an_attempt_without_length(spark):
    tie = [packet(1, 0, "c", "tie", SYN), packet(2, 60, "c", "tie", SYN), packet(3, 180, "c", "tie", ACK)]
    instant = [packet(4, 5, "c", "instant", SYN), packet(5, 5, "instant", "c", RST)]
    other = [packet(6, 5, "c", "other", SYN, "UDP"), packet(7, 5, "c", "other", None)]
    noon = START.replace(tzinfo=None)
    assert measured(spark, tie + instant + other) == {"tie": (1, 0, 0, 1, 1, noon), "instant": (1, 0, 1, 0, 0, None)}
    assert measured(spark, other) == {}


def test_a_busy_connection_and_a_flooded_server(spark):
    busy = [packet(i, i * 0.05, "c", "s", SYN if i % 50 == 0 else ACK) for i in range(2000)]
    flood = [packet(5000 + i, 3 + i * 0.01, f"f{i}", "s", SYN) for i in range(1500)]
    assert measured(spark, busy + flood) == counted(busy + flood)

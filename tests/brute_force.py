"""Plain-Python restatements of flow semantics, used only as test oracles.

They walk packets one at a time in arrival order, the way a capture tool would,
so they share no code or plan with the Spark operators they check.
"""

from __future__ import annotations

import ipaddress
import math

import pandas as pd

DEFAULTS = {"src_ip": "0.0.0.0", "dst_ip": "0.0.0.0", "src_port": 0, "dst_port": 0,
            "protocol": "TCP", "length": 64, "header_length": 40}


def to_micros(ts) -> int:
    t = pd.Timestamp(ts)
    return t.value // 1000


def parse_subnets(cidrs) -> list:
    nets = []
    for c in cidrs:
        if c is None:
            continue
        c = c.strip()
        if not c:
            continue
        try:
            nets.append(ipaddress.ip_network(c, strict=False))
        except ValueError:
            continue
    return nets


def inbound(addr, nets) -> float:
    if addr is None or not nets:
        return 0.0
    text = str(addr).strip()
    if text.lower() == "localhost":
        text = "127.0.0.1"
    try:
        ip = ipaddress.ip_address(text)
    except ValueError:
        return 0.0
    return 1.0 if any(ip.version == n.version and ip in n for n in nets) else 0.0


class _Flow:
    def __init__(self, src, dst, protocol, opening_seq):
        self.src, self.dst, self.protocol = src, dst, protocol
        self.opening_seq = opening_seq
        self.times, self.lengths, self.dirs = [], [], []
        self.hdr = {True: 0, False: 0}
        self.win = {True: None, False: None}
        self.flags = {b: 0 for b in (1, 2, 4, 8, 16, 32)}
        self.max_ts = None

    def flow_id(self):
        return f"{self.src[0]}:{self.src[1]}-{self.dst[0]}:{self.dst[1]}-{self.protocol}"


def assemble(packets: pd.DataFrame, timeout_s: float | None = None):
    """Return (flows, per_packet) where flows is a list of _Flow in creation order."""
    rows = packets[packets["ts"].notna()].copy()
    for col, value in DEFAULTS.items():
        rows[col] = rows[col].astype(object).where(rows[col].notna(), value)
    rows = rows.sort_values("seq", kind="stable")
    open_flows, done, per_packet = {}, [], []
    timeout_us = None if timeout_s is None else int(timeout_s * 1_000_000)
    segment_of = {}
    for r in rows.itertuples(index=False):
        ts = to_micros(r.ts)
        s, d = (r.src_ip, int(r.src_port)), (r.dst_ip, int(r.dst_port))
        ukey = (r.protocol, min(s, d), max(s, d))
        flags = None if pd.isna(r.tcp_flags) else int(r.tcp_flags)
        synack = r.protocol == "TCP" and flags is not None and (flags & 18) == 18
        f = open_flows.get(ukey)
        if f is not None and timeout_us is not None and ts > f.max_ts + timeout_us:
            done.append(f)
            f = None
        if f is None:
            src, dst = (d, s) if synack else (s, d)
            f = _Flow(src, dst, r.protocol, r.seq)
            segment_of[ukey] = segment_of.get(ukey, 0) + 1
            f.segment = segment_of[ukey]
            open_flows[ukey] = f
        if s == d:
            fwd = not (synack and r.seq == f.opening_seq)
        else:
            fwd = s == f.src
        f.times.append(ts)
        f.lengths.append(int(r.length))
        f.dirs.append(fwd)
        f.hdr[fwd] += int(r.header_length)
        if r.tcp_window is not None and not pd.isna(r.tcp_window) and f.win[fwd] is None:
            f.win[fwd] = int(r.tcp_window)
        if flags is not None:
            for b in f.flags:
                if flags & b:
                    f.flags[b] += 1
        f.max_ts = ts if f.max_ts is None else max(f.max_ts, ts)
        per_packet.append((r.seq, f, len(f.times) - 1))
    done.extend(open_flows.values())
    return done, per_packet


def mean(xs):
    return sum(xs) / len(xs) if xs else 0.0


def gaps(times):
    return [max(0, b - a) for a, b in zip(times, times[1:])]


def features(f: _Flow, nets) -> dict:
    fwd_t = [t for t, d in zip(f.times, f.dirs) if d]
    bwd_t = [t for t, d in zip(f.times, f.dirs) if not d]
    fwd_l = [n for n, d in zip(f.lengths, f.dirs) if d]
    fg, bg, ag = gaps(fwd_t), gaps(bwd_t), gaps(f.times)
    dur_us = max(f.times) - min(f.times)
    dur = dur_us / 1e6
    std = (math.sqrt(sum((x - mean(fg)) ** 2 for x in fg) / len(fg)) if fg else 0.0)
    n_b = len(bwd_t)
    n_f = len(fwd_t)
    return {
        "min_packet_length": float(min(f.lengths)),
        "inbound": inbound(f.dst[0], nets),
        "fwd_packet_length_min": float(min(fwd_l)) if fwd_l else 0.0,
        "fwd_packet_length_mean": mean(fwd_l),
        "avg_fwd_segment_size": mean(fwd_l),
        "average_packet_size": mean(f.lengths),
        "bwd_iat_max": float(max(bg)) if bg else 0.0,
        "bwd_packets_s": n_b / dur if dur > 0 else 0.0,
        "packet_length_mean": mean(f.lengths),
        "bwd_header_length": float(f.hdr[False]),
        "urg_flag_count": float(f.flags[32]),
        "total_backward_packets": float(n_b),
        "fwd_iat_std": std,
        "down_up_ratio": n_b / n_f if n_f else 0.0,
        "fwd_iat_mean": mean(fg),
        "flow_iat_mean": mean(ag),
        "ack_flag_count": float(f.flags[16]),
        "init_win_bytes_forward": float(f.win[True]) if f.win[True] is not None else -1.0,
        "bwd_iat_mean": mean(bg),
        "init_win_bytes_backward": float(f.win[False]) if f.win[False] is not None else -1.0,
    }

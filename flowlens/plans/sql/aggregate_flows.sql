-- Per-flow counters with oriented endpoints; flows never expire.
WITH p AS (
    SELECT seq, epoch_us(ts) AS t, coalesce(src_ip, '0.0.0.0') AS si, coalesce(dst_ip, '0.0.0.0') AS di,
           coalesce(src_port, 0) AS sp, coalesce(dst_port, 0) AS dp, coalesce(protocol, 'TCP') AS proto,
           coalesce(length, 64) AS len, coalesce(header_length, 40) AS hdr, tcp_flags, tcp_window
    FROM packets WHERE ts IS NOT NULL
), k AS (
    SELECT *, (si < di OR (si = di AND sp <= dp)) AS s_is_a,
           CASE WHEN si < di OR (si = di AND sp <= dp) THEN si ELSE di END AS a_ip,
           CASE WHEN si < di OR (si = di AND sp <= dp) THEN sp ELSE dp END AS a_port,
           CASE WHEN si < di OR (si = di AND sp <= dp) THEN di ELSE si END AS b_ip,
           CASE WHEN si < di OR (si = di AND sp <= dp) THEN dp ELSE sp END AS b_port,
           (proto = 'TCP' AND (coalesce(tcp_flags, 0) & 18) = 18) AS synack,
           coalesce(tcp_flags, 0) AS fl
    FROM p
), f AS (
    SELECT proto, a_ip, a_port, b_ip, b_port, min(seq) AS first_seq,
           arg_min(s_is_a, seq) AS f_sender_a, arg_min(synack, seq) AS f_synack
    FROM k GROUP BY ALL
), o AS (
    SELECT k.*, f.first_seq,
           CASE WHEN k.a_ip = k.b_ip AND k.a_port = k.b_port THEN true
                WHEN f.f_synack THEN NOT f.f_sender_a ELSE f.f_sender_a END AS src_is_a
    FROM k JOIN f USING (proto, a_ip, a_port, b_ip, b_port)
), d AS (
    SELECT *,
           CASE WHEN src_is_a THEN a_ip ELSE b_ip END AS src_ip, CASE WHEN src_is_a THEN b_ip ELSE a_ip END AS dst_ip,
           CASE WHEN src_is_a THEN a_port ELSE b_port END AS src_port,
           CASE WHEN src_is_a THEN b_port ELSE a_port END AS dst_port,
           CASE WHEN a_ip = b_ip AND a_port = b_port THEN NOT (synack AND seq = first_seq)
                ELSE s_is_a = src_is_a END AS fwd
    FROM o
)
SELECT src_ip || ':' || CAST(src_port AS VARCHAR) || '-' || dst_ip || ':' || CAST(dst_port AS VARCHAR) || '-' || proto
           AS flow_id,
       src_ip, dst_ip, src_port, dst_port, proto AS protocol,
       make_timestamp(min(t)) AS start_ts, make_timestamp(max(t)) AS end_ts, max(t) - min(t) AS duration_us,
       count(*) FILTER (WHERE fwd) AS fwd_packets, count(*) FILTER (WHERE NOT fwd) AS bwd_packets,
       coalesce(sum(len) FILTER (WHERE fwd), 0) AS fwd_bytes, coalesce(sum(len) FILTER (WHERE NOT fwd), 0) AS bwd_bytes,
       coalesce(sum(hdr) FILTER (WHERE fwd), 0) AS fwd_header_bytes,
       coalesce(sum(hdr) FILTER (WHERE NOT fwd), 0) AS bwd_header_bytes,
       count(*) FILTER (WHERE fl & 1 <> 0) AS fin_count, count(*) FILTER (WHERE fl & 2 <> 0) AS syn_count,
       count(*) FILTER (WHERE fl & 4 <> 0) AS rst_count, count(*) FILTER (WHERE fl & 8 <> 0) AS psh_count,
       count(*) FILTER (WHERE fl & 16 <> 0) AS ack_count, count(*) FILTER (WHERE fl & 32 <> 0) AS urg_count,
       coalesce(arg_min(tcp_window, seq) FILTER (WHERE fwd AND tcp_window IS NOT NULL), -1) AS init_win_fwd,
       coalesce(arg_min(tcp_window, seq) FILTER (WHERE NOT fwd AND tcp_window IS NOT NULL), -1) AS init_win_bwd
FROM d
GROUP BY src_ip, dst_ip, src_port, dst_port, proto

-- Each packet's oriented flow id and direction: the flow's lowest-seq packet names the source,
-- or its receiver when that packet is a TCP SYN+ACK.
WITH p AS (
    SELECT seq, ts, coalesce(src_ip, '0.0.0.0') AS si, coalesce(dst_ip, '0.0.0.0') AS di,
           coalesce(src_port, 0) AS sp, coalesce(dst_port, 0) AS dp, coalesce(protocol, 'TCP') AS proto,
           tcp_flags
    FROM packets WHERE ts IS NOT NULL
), k AS (
    SELECT *, (si < di OR (si = di AND sp <= dp)) AS s_is_a,
           CASE WHEN si < di OR (si = di AND sp <= dp) THEN si ELSE di END AS a_ip,
           CASE WHEN si < di OR (si = di AND sp <= dp) THEN sp ELSE dp END AS a_port,
           CASE WHEN si < di OR (si = di AND sp <= dp) THEN di ELSE si END AS b_ip,
           CASE WHEN si < di OR (si = di AND sp <= dp) THEN dp ELSE sp END AS b_port,
           (proto = 'TCP' AND (coalesce(tcp_flags, 0) & 18) = 18) AS synack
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
)
SELECT seq, ts,
       CASE WHEN src_is_a THEN a_ip ELSE b_ip END || ':' || CAST(CASE WHEN src_is_a THEN a_port ELSE b_port END AS VARCHAR)
       || '-' || CASE WHEN src_is_a THEN b_ip ELSE a_ip END || ':' || CAST(CASE WHEN src_is_a THEN b_port ELSE a_port END AS VARCHAR)
       || '-' || proto AS flow_id,
       CASE WHEN a_ip = b_ip AND a_port = b_port THEN NOT (synack AND seq = first_seq)
            ELSE s_is_a = src_is_a END AS is_forward
FROM o

-- Handshakes per server: begun, by how they ended, and the most that were half-open at once.
WITH p AS (
    SELECT DISTINCT seq, ts, coalesce(src_ip, '0.0.0.0') AS a, coalesce(src_port, 0) AS ap, coalesce(dst_ip, '0.0.0.0') AS b, coalesce(dst_port, 0) AS bp,
           CASE WHEN tcp_flags & 4 > 0 THEN 'reset' WHEN tcp_flags & 18 = 2 THEN 'syn' WHEN tcp_flags & 18 = 16 THEN 'completed' END AS kind
    FROM packets WHERE ts IS NOT NULL AND coalesce(protocol, 'TCP') = 'TCP' AND tcp_flags IS NOT NULL
), e AS (
    SELECT a, ap, b, bp, ts, seq, kind FROM p WHERE kind IS NOT NULL
    UNION ALL SELECT b, bp, a, ap, ts, seq, kind FROM p WHERE kind = 'reset'
), n AS (
    SELECT *, lag(kind) OVER w = 'syn' AND ts - lag(ts) OVER w < INTERVAL 2 MINUTE AS goes_on,
           coalesce(lead(ts) OVER w - ts < INTERVAL 2 MINUTE, false) AS in_time, lead(kind) OVER w AS next_kind, lead(ts) OVER w AS next_ts
    FROM e WINDOW w AS (PARTITION BY a, ap, b, bp ORDER BY ts, seq)
), m AS (
    SELECT b, bp, ts AS moment, 1 AS change, 'begun' AS what FROM n WHERE kind = 'syn' AND NOT coalesce(goes_on, false)
    UNION ALL SELECT b, bp, next_ts, -1, next_kind FROM n WHERE kind = 'syn' AND in_time AND next_kind <> 'syn'
    UNION ALL SELECT b, bp, ts + INTERVAL 2 MINUTE, -1, 'abandoned' FROM n WHERE kind = 'syn' AND NOT in_time
), o AS (
    SELECT b, bp, moment, sum(sum(change)) OVER (PARTITION BY b, bp ORDER BY moment) AS half_open FROM m GROUP BY b, bp, moment
), k AS (
    SELECT b, bp, max(half_open) AS peak, arg_max(moment, (half_open, -epoch_us(moment))) AS peak_at FROM o GROUP BY b, bp
)
SELECT b AS server_ip, bp AS server_port, count(*) FILTER (what = 'begun') AS attempts, count(*) FILTER (what = 'completed') AS completed,
       count(*) FILTER (what = 'reset') AS reset, count(*) FILTER (what = 'abandoned') AS abandoned,
       any_value(peak)::BIGINT AS peak_half_open, any_value(CASE WHEN peak > 0 THEN peak_at END) AS peak_ts
FROM m JOIN k USING (b, bp) GROUP BY b, bp

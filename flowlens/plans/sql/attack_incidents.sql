-- Attack records per victim, cut where more than ten minutes pass without one.
WITH req AS (
    SELECT alert_id, arg_max(upper(regexp_replace(status, '^\s+|\s+$', '', 'g')), update_seq) AS st FROM alert_updates
    WHERE upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('NEW', 'ACKNOWLEDGED', 'RESOLVED') GROUP BY alert_id
), by_record AS (
    SELECT record_id, count(*) AS n, count(*) FILTER (coalesce(st, status) IN ('NEW', 'ACKNOWLEDGED')) AS open
    FROM alerts LEFT JOIN req ON alert_id = id WHERE record_id IS NOT NULL GROUP BY record_id
), r AS (
    SELECT lower(regexp_replace(destination_ip, '^\s+|\s+$', '', 'g')) AS victim, lower(regexp_replace(source_ip, '^\s+|\s+$', '', 'g')) AS source,
           timestamp AS ts, packet_count, n, open
    FROM traffic_records LEFT JOIN by_record ON record_id = id WHERE upper(prediction) = 'DDOS' OR upper(risk_level) = 'HIGH'
), g AS (
    SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 10 MINUTE, true) AS starts FROM r WINDOW w AS (PARTITION BY victim ORDER BY ts)
), i AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY victim ORDER BY ts ROWS UNBOUNDED PRECEDING) AS k FROM g
)
SELECT victim, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS records, count(DISTINCT source) AS sources,
       coalesce(sum(packet_count), 0)::BIGINT AS packets, coalesce(sum(n), 0)::BIGINT AS alerts, coalesce(sum(open), 0)::BIGINT AS open_alerts
FROM i GROUP BY victim, k

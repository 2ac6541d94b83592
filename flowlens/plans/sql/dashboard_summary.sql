-- Dashboard counts: records by verdict and risk, and alerts still open after updates.
WITH req AS (
    SELECT DISTINCT update_seq, alert_id,
           upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st
    FROM alert_updates
), valid AS (
    SELECT r.* FROM req r JOIN alerts a ON a.id = r.alert_id
    WHERE r.st IN ('NEW', 'ACKNOWLEDGED', 'RESOLVED')
), latest AS (
    SELECT alert_id, arg_max(st, update_seq) AS st FROM valid GROUP BY alert_id
), cur AS (
    SELECT coalesce(l.st, a.status) AS status FROM alerts a LEFT JOIN latest l ON l.alert_id = a.id
)
SELECT (SELECT count(*) FROM traffic_records) AS total_records,
       (SELECT count(*) FROM traffic_records WHERE lower(prediction) = 'normal') AS normal_records,
       (SELECT count(*) FROM traffic_records WHERE lower(prediction) = 'ddos') AS ddos_records,
       (SELECT count(*) FROM traffic_records WHERE lower(risk_level) = 'high') AS high_risk_records,
       (SELECT count(*) FROM cur WHERE status IN ('NEW', 'ACKNOWLEDGED')) AS active_alerts

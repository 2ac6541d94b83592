-- The 50 newest alerts, ranked by time then id, both descending.
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank,
       id, "timestamp", alert_type, risk_level, message, source_ip, destination_ip, status, record_id
FROM alerts
ORDER BY "timestamp" DESC, id DESC
LIMIT 50

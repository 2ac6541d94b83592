-- With an empty term and no filters, every alert matches.
SELECT id, "timestamp", alert_type, risk_level, message, source_ip, destination_ip, status, record_id
FROM alerts

-- One DDoS alert per traffic record predicted DDoS or rated HIGH (case-blind, untrimmed).
SELECT id AS record_id, "timestamp", 'DDoS' AS alert_type, 'HIGH' AS risk_level,
       'DDoS traffic detected by ML classifier.' AS message, source_ip, destination_ip, 'NEW' AS status
FROM traffic_records
WHERE upper(prediction) = 'DDOS' OR upper(risk_level) = 'HIGH'

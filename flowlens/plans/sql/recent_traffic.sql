-- The 50 newest traffic records, ranked by time then id, both descending.
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank,
       id, "timestamp", source_ip, destination_ip, source_port, destination_port, protocol,
       flow_duration, packet_count, prediction, risk_level, confidence, source_type
FROM traffic_records
ORDER BY "timestamp" DESC, id DESC
LIMIT 50

-- First page (10 rows) of all records, newest first, with position and page count.
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS BIGINT) AS position,
       CAST(greatest(1, ceil((SELECT count(*) FROM traffic_records) / 10.0)) AS BIGINT) AS total_pages,
       id, "timestamp", source_ip, destination_ip, source_port, destination_port, protocol,
       flow_duration, packet_count, prediction, risk_level, confidence, source_type
FROM traffic_records
ORDER BY "timestamp" DESC, id DESC
LIMIT 10

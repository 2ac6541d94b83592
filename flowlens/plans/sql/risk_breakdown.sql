-- HIGH, MEDIUM and LOW counts, zero-filled; null or empty risk counts as LOW.
SELECT 'HIGH' AS risk_level, count(*) FILTER (WHERE upper(risk_level) = 'HIGH') AS records FROM traffic_records
UNION ALL
SELECT 'MEDIUM', count(*) FILTER (WHERE upper(risk_level) = 'MEDIUM') FROM traffic_records
UNION ALL
SELECT 'LOW', count(*) FILTER (WHERE upper(risk_level) = 'LOW' OR risk_level IS NULL OR risk_level = '')
FROM traffic_records

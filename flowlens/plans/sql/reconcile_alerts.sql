-- Attack records without an alert, alerts whose record calls for none, and second alerts of one record.
WITH calls AS (
    SELECT DISTINCT id FROM traffic_records WHERE upper(prediction) = 'DDOS' OR upper(risk_level) = 'HIGH'
), firsts AS (
    SELECT record_id, min(id) AS first_id FROM alerts WHERE record_id IS NOT NULL GROUP BY record_id
)
SELECT 'missing' AS finding, id AS record_id, NULL::BIGINT AS alert_id FROM calls WHERE id NOT IN (SELECT record_id FROM firsts)
UNION ALL
SELECT CASE WHEN c.id IS NULL THEN 'unfounded' ELSE 'repeated' END, a.record_id, a.id
FROM alerts a JOIN firsts f ON f.record_id = a.record_id LEFT JOIN calls c ON c.id = a.record_id
WHERE c.id IS NULL OR a.id > f.first_id

-- DDoS and Normal record counts, omitting an empty class.
SELECT prediction, records FROM (
    SELECT 'DDoS' AS prediction, count(*) FILTER (WHERE lower(prediction) = 'ddos') AS records FROM traffic_records
    UNION ALL
    SELECT 'Normal', count(*) FILTER (WHERE lower(prediction) = 'normal') FROM traffic_records
) WHERE records > 0

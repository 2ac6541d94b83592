-- live / sample / unlabeled from the provenance text.
SELECT id,
       CASE WHEN p LIKE '%live%' OR p LIKE '%wifi%' OR p LIKE '%wi-fi%' THEN 'live'
            WHEN p LIKE '%sample%' OR p LIKE '%dataset%' OR p LIKE '%test%' OR p LIKE '%benchmark%' THEN 'sample'
            ELSE 'unlabeled' END AS source_class
FROM (SELECT id, lower(nullif(source_type, '')) AS p FROM traffic_records)

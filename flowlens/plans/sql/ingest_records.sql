-- Posted monitoring records stored as live traffic rows: required keys present and not null,
-- optional numbers read from JSON numbers or numeric text, protocol defaulting to TCP.
WITH p AS (
    SELECT post_id, received_at, body, json_valid(body) AND json_type(body) = 'OBJECT' AS is_obj
    FROM record_posts
), f AS (
    SELECT *,
           CASE WHEN is_obj THEN json_type(body, '$.source_ip') END AS k_src,
           CASE WHEN is_obj THEN json_type(body, '$.destination_ip') END AS k_dst,
           CASE WHEN is_obj THEN json_type(body, '$.prediction') END AS k_pred,
           CASE WHEN is_obj THEN json_type(body, '$.risk_level') END AS k_risk,
           CASE WHEN is_obj THEN json_type(body, '$.protocol') END AS k_proto
    FROM p
), n AS (
    SELECT *,
           json_type(body, '$.source_port') AS k_sp, json_extract_string(body, '$.source_port') AS t_sp,
           json_type(body, '$.destination_port') AS k_dp, json_extract_string(body, '$.destination_port') AS t_dp,
           json_type(body, '$.packet_count') AS k_pc, json_extract_string(body, '$.packet_count') AS t_pc,
           json_type(body, '$.flow_duration') AS k_fd, json_extract_string(body, '$.flow_duration') AS t_fd,
           json_type(body, '$.confidence') AS k_cf, json_extract_string(body, '$.confidence') AS t_cf
    FROM f WHERE is_obj
), v AS (
    SELECT *,
           CASE WHEN k_sp IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(trunc(CAST(t_sp AS DOUBLE)) AS INTEGER)
                WHEN k_sp = 'VARCHAR' AND regexp_full_match(t_sp, '\s*[+-]?[0-9]+\s*')
                     THEN TRY_CAST(regexp_replace(t_sp, '^\s+|\s+$', '', 'g') AS INTEGER) END AS source_port,
           CASE WHEN k_dp IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(trunc(CAST(t_dp AS DOUBLE)) AS INTEGER)
                WHEN k_dp = 'VARCHAR' AND regexp_full_match(t_dp, '\s*[+-]?[0-9]+\s*')
                     THEN TRY_CAST(regexp_replace(t_dp, '^\s+|\s+$', '', 'g') AS INTEGER) END AS destination_port,
           CASE WHEN k_pc IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(trunc(CAST(t_pc AS DOUBLE)) AS BIGINT)
                WHEN k_pc = 'VARCHAR' AND regexp_full_match(t_pc, '\s*[+-]?[0-9]+\s*')
                     THEN TRY_CAST(regexp_replace(t_pc, '^\s+|\s+$', '', 'g') AS BIGINT) END AS packet_count,
           CASE WHEN k_fd IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(t_fd AS DOUBLE)
                WHEN k_fd = 'VARCHAR' AND regexp_full_match(regexp_replace(t_fd, '^\s+|\s+$', '', 'g'),
                     '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))')
                     THEN TRY_CAST(regexp_replace(t_fd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS flow_duration,
           CASE WHEN k_cf IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(t_cf AS DOUBLE)
                WHEN k_cf = 'VARCHAR' AND regexp_full_match(regexp_replace(t_cf, '^\s+|\s+$', '', 'g'),
                     '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))')
                     THEN TRY_CAST(regexp_replace(t_cf, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS confidence
    FROM n
)
SELECT post_id, post_id AS id, received_at AS "timestamp",
       json_extract_string(body, '$.source_ip') AS source_ip,
       json_extract_string(body, '$.destination_ip') AS destination_ip,
       source_port, destination_port,
       CASE WHEN k_proto IS NULL OR k_proto = 'NULL' THEN 'TCP' ELSE json_extract_string(body, '$.protocol') END
           AS protocol,
       flow_duration, packet_count,
       json_extract_string(body, '$.prediction') AS prediction,
       json_extract_string(body, '$.risk_level') AS risk_level,
       confidence, 'live' AS source_type
FROM v
WHERE k_src IS NOT NULL AND k_src <> 'NULL' AND k_dst IS NOT NULL AND k_dst <> 'NULL'
  AND k_pred IS NOT NULL AND k_pred <> 'NULL' AND k_risk IS NOT NULL AND k_risk <> 'NULL'
  AND (k_sp IS NULL OR k_sp = 'NULL' OR source_port IS NOT NULL)
  AND (k_dp IS NULL OR k_dp = 'NULL' OR destination_port IS NOT NULL)
  AND (k_pc IS NULL OR k_pc = 'NULL' OR packet_count IS NOT NULL)
  AND (k_fd IS NULL OR k_fd = 'NULL' OR flow_duration IS NOT NULL)
  AND (k_cf IS NULL OR k_cf = 'NULL' OR confidence IS NOT NULL)

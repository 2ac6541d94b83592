-- Shannon entropy in bits of source addresses per destination and minute.
WITH p AS (
    SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
           coalesce(dst_ip, '0.0.0.0') AS dst_ip, coalesce(src_ip, '0.0.0.0') AS src_ip
    FROM packets WHERE ts IS NOT NULL
), s AS (
    SELECT window_start, dst_ip, src_ip, count(*) AS n FROM p GROUP BY 1, 2, 3
), t AS (
    SELECT window_start, dst_ip, sum(n) OVER (PARTITION BY window_start, dst_ip) AS total, n FROM s
)
SELECT window_start, dst_ip, CAST(max(total) AS BIGINT) AS packets, count(*) AS distinct_sources,
       coalesce(-sum((n / total) * log2(n / total)), 0) + 0.0 AS entropy_bits
FROM t GROUP BY 1, 2

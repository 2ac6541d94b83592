-- Per destination and epoch-aligned minute: rates, mean size and SYN/ACK ratio.
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start, dst_ip,
       count(*) AS packets, sum(length) AS bytes,
       count(*) / 60.0 AS packets_per_s, sum(length) / 60.0 AS bytes_per_s,
       sum(length) / count(*) AS mean_size,
       count(*) FILTER (WHERE (coalesce(tcp_flags, 0) & 2) <> 0) AS syn_packets,
       count(*) FILTER (WHERE (coalesce(tcp_flags, 0) & 16) <> 0) AS ack_packets,
       CASE WHEN count(*) FILTER (WHERE (coalesce(tcp_flags, 0) & 16) <> 0) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE (coalesce(tcp_flags, 0) & 2) <> 0)
                 / count(*) FILTER (WHERE (coalesce(tcp_flags, 0) & 16) <> 0) END AS syn_ack_ratio
FROM (SELECT ts, coalesce(dst_ip, '0.0.0.0') AS dst_ip, coalesce(length, 64) AS length, tcp_flags
      FROM packets WHERE ts IS NOT NULL)
GROUP BY 1, 2

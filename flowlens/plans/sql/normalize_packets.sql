-- Packets with defaults filled and rows without a capture time removed.
SELECT seq, ts, coalesce(src_ip, '0.0.0.0') AS src_ip, coalesce(dst_ip, '0.0.0.0') AS dst_ip,
       coalesce(src_port, 0) AS src_port, coalesce(dst_port, 0) AS dst_port,
       coalesce(protocol, 'TCP') AS protocol, coalesce(length, 64) AS length,
       coalesce(header_length, 40) AS header_length, tcp_flags, tcp_window
FROM packets WHERE ts IS NOT NULL

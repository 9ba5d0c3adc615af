SELECT strftime(ten_seconds, '%Y-%m-%dT%H:%M:%SZ') AS start_time,
       strftime(ten_seconds + INTERVAL 10 SECOND, '%Y-%m-%dT%H:%M:%SZ') AS end_time,
       10000::BIGINT AS window_size, count(*) AS event_count,
       hex('key-to-group') || lpad(hex(epoch_ms(ten_seconds)), 16, '0') AS key_hex
FROM changes
WHERE NOT late_for_ten_seconds
GROUP BY ten_seconds

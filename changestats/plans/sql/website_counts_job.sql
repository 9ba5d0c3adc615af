SELECT website, minute AS window_start, count(*) AS event_count,
       hex(website) || lpad(hex(epoch_ms(minute)), 16, '0') AS key_hex,
       json_object('website', website, 'count', count(*))::VARCHAR AS message
FROM changes
WHERE NOT late_for_minute
GROUP BY website, minute

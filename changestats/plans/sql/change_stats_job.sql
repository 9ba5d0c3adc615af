SELECT 'bots' AS stat, label AS stat_key, NULL::TIMESTAMP AS window_start, count(*) AS event_count
FROM changes GROUP BY ALL
UNION ALL
SELECT 'website', website, minute, count(*) FROM changes WHERE NOT late_for_minute GROUP BY ALL
UNION ALL
SELECT 'timeseries', 'key-to-group', ten_seconds, count(*) FROM changes WHERE NOT late_for_ten_seconds GROUP BY ALL

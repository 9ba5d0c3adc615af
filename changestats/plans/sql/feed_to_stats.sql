SELECT 'bots' AS stat, label AS stat_key, NULL::TIMESTAMP AS window_start, count(*) AS event_count
FROM feed_changes GROUP BY ALL
UNION ALL
SELECT 'website', website, date_trunc('minute', captured_at), count(*) FROM feed_changes GROUP BY ALL
UNION ALL
SELECT 'timeseries', 'key-to-group', time_bucket(INTERVAL 10 SECOND, captured_at), count(*) FROM feed_changes GROUP BY ALL

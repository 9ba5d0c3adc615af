SELECT website, record_ts AS last_seen, lead(record_ts) OVER (PARTITION BY website ORDER BY record_ts) AS resumed_at
FROM changes
WHERE website <> 'parse-error'
QUALIFY coalesce(resumed_at, (SELECT max(record_ts) FROM deliveries)) > last_seen + INTERVAL 15 MINUTE

SELECT website, minute AS window_start, count(*) AS event_count FROM changes GROUP BY ALL

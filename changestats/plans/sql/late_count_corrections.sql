SELECT website, minute AS window_start, count(*) FILTER (NOT late_for_minute) AS live_count,
       count(*) FILTER (late_for_minute) AS late_count, count(*) AS corrected_count
FROM changes
GROUP BY ALL
HAVING late_count > 0

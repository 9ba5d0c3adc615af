WITH minutes AS (
    SELECT website, minute, count(*) AS n FROM changes GROUP BY ALL
    UNION ALL
    SELECT NULL, minute, count(*) FROM changes GROUP BY minute
)
SELECT grain, date_trunc(grain, minute) AS period_start, website, sum(n)::BIGINT AS event_count,
       first(minute ORDER BY n DESC, minute) AS peak_minute, max(n) AS peak_count
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM minutes)
GROUP BY ALL

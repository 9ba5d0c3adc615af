SELECT hour AS hour_start, (row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, website))::INTEGER AS site_rank,
       website, count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY hour) AS share
FROM changes
WHERE website <> 'parse-error'
GROUP BY hour, website
QUALIFY site_rank <= 10

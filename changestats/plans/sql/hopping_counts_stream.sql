SELECT label, minute - to_minutes(hops_back) AS window_start, minute + to_minutes(5 - hops_back) AS window_end,
       count(*) AS event_count
FROM (SELECT label, minute, unnest(range(5)) AS hops_back FROM changes)
GROUP BY ALL

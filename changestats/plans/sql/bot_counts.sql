SELECT label, count(*) AS event_count FROM changes GROUP BY ALL

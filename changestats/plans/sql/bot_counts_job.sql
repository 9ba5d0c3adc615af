SELECT label, count(*) AS event_count, json_object(label, count(*))::VARCHAR AS message FROM changes GROUP BY label

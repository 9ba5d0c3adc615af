SELECT server_name, (row_number() OVER (PARTITION BY server_name ORDER BY count(*) DESC, title))::INTEGER AS page_rank,
       title, count(*) AS edits, count(DISTINCT user_name) AS editors
FROM latest_changes
WHERE server_name IS NOT NULL AND title IS NOT NULL AND change_type IN ('edit', 'new')
GROUP BY server_name, title
QUALIFY page_rank <= 5

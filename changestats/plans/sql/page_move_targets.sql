WITH RECURSIVE moves AS (
    SELECT DISTINCT server_name, title AS from_title, move_target AS to_title, made_second AS moved_at
    FROM changes
    WHERE log_type = 'move' AND server_name IS NOT NULL AND title IS NOT NULL AND move_target IS NOT NULL AND made_second IS NOT NULL
),
successors AS (
    SELECT m.server_name, m.to_title AS title, m.moved_at AS since, min((n.moved_at, n.to_title)) AS successor
    FROM moves m JOIN moves n ON n.server_name = m.server_name AND n.from_title = m.to_title AND n.moved_at > m.moved_at
    GROUP BY ALL
),
walks AS (
    SELECT *, to_title AS title, moved_at AS since FROM moves
    UNION ALL
    SELECT server_name, from_title, to_title, moved_at, successor[2], successor[1]
    FROM walks JOIN successors USING (server_name, title, since)
)
SELECT server_name, from_title, to_title, moved_at, arg_max(title, since) AS final_title, count(*) AS hops FROM walks GROUP BY ALL

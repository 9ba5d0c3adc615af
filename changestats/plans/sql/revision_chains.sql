WITH RECURSIVE revisions AS (
    SELECT server_name, new_revision AS revision_id, min(old_revision) FILTER (old_revision < new_revision) AS parent
    FROM changes WHERE server_name IS NOT NULL AND new_revision IS NOT NULL GROUP BY ALL
),
chains AS (
    SELECT server_name, revision_id, revision_id AS root_revision, 0::BIGINT AS depth
    FROM revisions r
    WHERE NOT EXISTS (FROM revisions p WHERE p.server_name = r.server_name AND p.revision_id = r.parent)
    UNION ALL
    SELECT r.server_name, r.revision_id, root_revision, depth + 1
    FROM chains c JOIN revisions r ON r.server_name = c.server_name AND r.parent = c.revision_id
)
SELECT *, count(*) OVER (PARTITION BY server_name, root_revision) AS chain_size FROM chains

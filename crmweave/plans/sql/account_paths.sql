-- Each live account that reaches a root, with the ids from that root down to itself.
WITH RECURSIVE links AS (
    SELECT id, (
        SELECT min(p.id) FROM accounts p WHERE p.deleted_at IS NULL AND p.source_id = nullif(a.parent_account_id, '')
    ) AS parent_id
    FROM accounts a WHERE deleted_at IS NULL
), paths AS (
    SELECT id, [id] AS path FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.id, list_append(path, links.id) FROM links JOIN paths ON links.parent_id = paths.id
)
SELECT * FROM paths

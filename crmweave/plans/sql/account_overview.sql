WITH people AS (SELECT * FROM contacts WHERE deleted_at IS NULL AND account_id <> ''),
sales AS (SELECT * FROM deals WHERE deleted_at IS NULL AND account_id <> ''),
seen AS (
    SELECT DISTINCT p.account_id, v.source_id, v.visited_time
    FROM @import_visits v JOIN people p ON p.source_id = v.parent_source_id
)
SELECT id, account_name,
    (SELECT count(*) FROM people WHERE account_id = a.source_id) AS contact_count,
    (SELECT count(*) FROM sales WHERE account_id = a.source_id) AS deal_count,
    coalesce((
        SELECT sum(amount) FROM sales WHERE account_id = a.source_id AND stage = 'Closed Won'
    ), 0)::DECIMAL(25, 2) AS won_amount,
    coalesce((
        SELECT sum(amount) FROM sales
        WHERE account_id = a.source_id AND coalesce(stage, '') NOT IN ('Closed Won', 'Closed Lost')
    ), 0)::DECIMAL(25, 2) AS open_amount,
    (SELECT count(*) FROM seen WHERE account_id = a.source_id) AS visit_count,
    (SELECT max(visited_time) FROM seen WHERE account_id = a.source_id) AS last_visit
FROM accounts a WHERE deleted_at IS NULL

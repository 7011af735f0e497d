WITH grouped AS (
    SELECT id, min(id) OVER same AS keep_id FROM contacts WHERE deleted_at IS NULL AND trim(email, ' ') <> ''
    WINDOW same AS (PARTITION BY lower(trim(email, ' '))) QUALIFY count(*) OVER same > 1
), offers AS (
    -- arg_max skips null values, so this is each column's last non-null value among the donors.
    SELECT keep_id, arg_max(COLUMNS(* EXCLUDE (id, keep_id)), id)
    FROM (SELECT * FROM contacts JOIN grouped USING (id) WHERE id <> keep_id) GROUP BY keep_id
)
SELECT c.id, CASE WHEN g.id IS NULL THEN 'untouched' WHEN c.id = g.keep_id THEN 'keeper' ELSE 'donor' END AS merge_role,
    g.keep_id, c.source_id,
    coalesce(nullif(c.account_id, ''), o.account_id, c.account_id) AS account_id,
    coalesce(nullif(c.first_name, ''), o.first_name, c.first_name) AS first_name,
    coalesce(nullif(c.last_name, ''), o.last_name, c.last_name) AS last_name,
    coalesce(nullif(c.title, ''), o.title, c.title) AS title,
    coalesce(nullif(c.email, ''), o.email, c.email) AS email,
    coalesce(nullif(c.phone, ''), o.phone, c.phone) AS phone,
    coalesce(nullif(c.department, ''), o.department, c.department) AS department,
    coalesce(nullif(c.mailing_city, ''), o.mailing_city, c.mailing_city) AS mailing_city,
    if(merge_role = 'keeper', 'modified', c.sync_status) AS sync_status,
    if(merge_role = 'donor', TIMESTAMPTZ '2025-07-01 00:00:00+00', c.deleted_at) AS deleted_at
FROM contacts c LEFT JOIN grouped g ON g.id = c.id LEFT JOIN offers o ON o.keep_id = c.id

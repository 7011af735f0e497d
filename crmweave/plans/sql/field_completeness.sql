WITH records AS (
    SELECT 'accounts' AS table_name, to_json(accounts) AS cells FROM accounts WHERE deleted_at IS NULL
    UNION ALL SELECT 'contacts', to_json(contacts) FROM contacts WHERE deleted_at IS NULL
    UNION ALL SELECT 'leads', to_json(leads) FROM leads WHERE deleted_at IS NULL
    UNION ALL SELECT 'deals', to_json(deals) FROM deals WHERE deleted_at IS NULL
), counts AS (
    SELECT table_name, column_name, count(*) FILTER ((cells ->> column_name) <> '') AS filled, count(*) AS total
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM records)
    WHERE column_name NOT IN (
        'id', 'created_at', 'updated_at', 'deleted_at', 'sync_status', 'sync_version', 'last_sync_at', 'custom_fields',
        'source_created_time', 'source_modified_time', 'source_created_by', 'source_modified_by')
    GROUP BY ALL
)
SELECT table_name, column_name, filled, total - filled AS unfilled, total,
    (round_even(1000 * filled / total, 0) / 10)::DECIMAL(4, 1) AS completeness
FROM counts

SELECT c.id AS change_id, c.table_name, c.record_id, conflict_resolution,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS processed_at, m.id IS NOT NULL AS record_found,
    CASE WHEN m.id IS NOT NULL AND bool_or(conflict_resolution = 'local_wins') OVER (PARTITION BY c.table_name, record_id)
        THEN 'modified' ELSE m.sync_status END AS sync_status
FROM change_log c LEFT JOIN @mirror_rows m ON m.table_name = c.table_name AND m.id = c.record_id
WHERE processing_status = 'conflict' AND c.processed_at IS NULL AND conflict_resolution IS NOT NULL

WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM change_log c
        WHERE c.processing_status = 'error' AND c.table_name = m.table_name AND c.record_id = m.id
    ) AS chosen
    FROM @mirror_rows m
)
SELECT table_name, id, chosen, sync_status AS old_status, if(chosen, 'pending', sync_status) AS sync_status,
    if(chosen, TIMESTAMPTZ '2025-07-01 00:00:00+00', updated_at) AS updated_at
FROM marked

WITH issues AS @validate_records,
changes AS @record_history,
stored AS (
    SELECT 'accounts' AS table_name, id, source_id, sync_status, deleted_at, false AS is_junk FROM accounts
    UNION ALL SELECT 'contacts', id, source_id, sync_status, deleted_at, false FROM contacts
    UNION ALL SELECT 'deals', id, source_id, sync_status, deleted_at, false FROM deals
    UNION ALL SELECT 'leads', id, source_id, sync_status, deleted_at, lead_status IS NOT DISTINCT FROM 'Junk' FROM leads
), judged AS (
    SELECT *, EXISTS (FROM issues i WHERE i.table_name = s.table_name AND i.id = s.id AND issue <> 'unlinked') AS is_invalid
    FROM stored s
)
SELECT table_name, id, if(is_invalid, ['update_status'], []) || if(is_junk, ['delete'], []) AS actions, source_id,
    sync_status AS old_status, if(is_invalid, 'error', sync_status) AS sync_status,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at,
    if(is_junk, TIMESTAMPTZ '2025-07-01 00:00:00+00', deleted_at) AS deleted_at,
    coalesce((
        SELECT list(change_id ORDER BY recency) FROM changes c WHERE c.table_name = j.table_name AND record_id = j.id
    ), []) AS history
FROM judged j WHERE is_invalid OR is_junk

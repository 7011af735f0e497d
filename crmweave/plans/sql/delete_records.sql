WITH asked AS (
    SELECT table_name, record_id, count(*) AS requests FROM staged_changes
    WHERE review_status = 'approved' AND change_type = 'delete' AND record_id IS NOT NULL GROUP BY ALL
)
SELECT asked.*,
    CASE WHEN m.id IS NULL THEN 'not_found' WHEN m.deleted_at IS NULL THEN 'deleted' ELSE 'already_deleted' END AS outcome,
    CASE WHEN m.id IS NOT NULL THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS deleted_at, m.sync_status
FROM asked LEFT JOIN @mirror_rows m ON m.table_name = asked.table_name AND m.id = asked.record_id

WITH activities AS (
    SELECT reviewed_by AS user_id, 'review' AS kind, created_at AS done_at FROM staged_changes
    UNION ALL SELECT user_id, 'sync', created_at FROM sync_jobs WHERE job_type <> 'upload'
    UNION ALL SELECT user_id, 'upload', landed_at FROM landed_files WHERE kind = 'upload'
)
SELECT user_id, count(*) FILTER (kind = 'review') AS reviews, count(*) FILTER (kind = 'sync') AS syncs,
    count(*) FILTER (kind = 'upload') AS uploads, max(done_at) AS last_activity
FROM activities WHERE user_id IS NOT NULL GROUP BY ALL

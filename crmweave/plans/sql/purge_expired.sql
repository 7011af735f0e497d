WITH verdicts AS (
    SELECT 'staged_changes' AS purged_table, push_status AS status,
        expires_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AND push_status IN ('pushed', 'failed') AS expired
    FROM staged_changes
    UNION ALL
    SELECT 'sync_jobs', status,
        job_type = 'upload' AND created_at < TIMESTAMPTZ '2025-06-30 00:00:00+00'
            AND status IN ('completed', 'completed_with_errors', 'failed', 'cancelled')
    FROM sync_jobs
)
SELECT purged_table, status, count(*) FILTER (expired) AS removed, count(*) FILTER (expired IS NOT TRUE) AS kept
FROM verdicts GROUP BY ALL

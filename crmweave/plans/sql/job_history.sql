WITH ranked AS (
    SELECT *, 'sync' AS job_group, row_number() OVER (ORDER BY started_at DESC NULLS LAST, id DESC) AS place
    FROM sync_jobs WHERE job_type <> 'upload'
    UNION ALL
    SELECT *, 'upload', row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC)
    FROM sync_jobs WHERE job_type = 'upload'
)
SELECT job_group, place::INT AS recency, id AS job_id, job_type, table_name, status, total_records, failed_records,
    started_at, completed_at
FROM ranked WHERE place <= 20

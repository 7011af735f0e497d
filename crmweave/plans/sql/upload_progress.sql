WITH unfinished AS (
    SELECT *, processed_records::BIGINT AS done, nullif(total_records, 0)::BIGINT AS total
    FROM sync_jobs WHERE job_type = 'upload' AND status IN ('pending', 'running')
)
SELECT id AS job_id, table_name, status,
    (sign(done * total) * ((20000 * abs(done) + abs(total)) // (2 * abs(total))) * 0.01)::DECIMAL(15, 2) AS percent_done,
    (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(created_at)) / 6e7 AS age_minutes
FROM unfinished

WITH timed AS (
    SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS seconds FROM sync_jobs
    WHERE job_type <> 'upload' AND status = 'completed' AND started_at IS NOT NULL AND completed_at IS NOT NULL
)
SELECT table_name, direction, count(*) AS jobs, avg(seconds) AS avg_seconds, min(seconds) AS min_seconds,
    max(seconds) AS max_seconds,
    avg((processed_records::BIGINT - failed_records) / nullif(timed.total_records, 0)) AS success_rate,
    sum(timed.total_records)::BIGINT AS total_records
FROM timed GROUP BY ALL

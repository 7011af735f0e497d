SELECT j.id AS job_id, job_type, status, count(c.id) AS change_count,
    count(DISTINCT (c.table_name, record_id)) FILTER (c.id IS NOT NULL) AS record_count,
    count(DISTINCT (c.table_name, record_id)) FILTER (processing_status = 'synced') AS synced_records,
    max((epoch_us(processed_at) - epoch_us(detected_at)) / 1e6) AS max_wait_seconds,
    avg((epoch_us(processed_at) - epoch_us(detected_at)) / 1e6) AS avg_wait_seconds
FROM sync_jobs j LEFT JOIN change_log c ON c.sync_job_id = j.id GROUP BY ALL

SELECT c.id AS change_id, c.table_name, record_id, source_id, change_type, change_source, detected_at,
    processing_status, j.status AS sync_job_status
FROM change_log c LEFT JOIN sync_jobs j ON j.id = c.sync_job_id
WHERE detected_at > TIMESTAMPTZ '2025-06-30 00:00:00+00'

SELECT (SELECT count(*) FROM sync_jobs WHERE status = 'pending' AND job_type <> 'upload') AS pending_syncs,
    (SELECT count(*) FROM sync_jobs WHERE status = 'running' AND job_type = 'upload') AS running_uploads,
    (SELECT count(*) FROM staged_changes WHERE review_status = 'pending') AS pending_reviews,
    (SELECT count(*) FROM change_log WHERE processing_status = 'conflict' AND processed_at IS NULL) AS open_conflicts,
    (SELECT count(*) FROM prospects WHERE sync_status = 'new') AS new_prospects

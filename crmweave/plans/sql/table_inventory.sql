WITH sizes AS (
    SELECT 'accounts', count(*), (SELECT count(*) FROM (DESCRIBE accounts)) FROM accounts
    UNION ALL SELECT 'contacts', count(*), (SELECT count(*) FROM (DESCRIBE contacts)) FROM contacts
    UNION ALL SELECT 'leads', count(*), (SELECT count(*) FROM (DESCRIBE leads)) FROM leads
    UNION ALL SELECT 'deals', count(*), (SELECT count(*) FROM (DESCRIBE deals)) FROM deals
    UNION ALL SELECT 'prospects', count(*), (SELECT count(*) FROM (DESCRIBE prospects)) FROM prospects
    UNION ALL SELECT 'record_pages', count(*), (SELECT count(*) FROM (DESCRIBE record_pages)) FROM record_pages
    UNION ALL SELECT 'visit_feed', count(*), (SELECT count(*) FROM (DESCRIBE visit_feed)) FROM visit_feed
    UNION ALL SELECT 'landed_files', count(*), (SELECT count(*) FROM (DESCRIBE landed_files)) FROM landed_files
    UNION ALL SELECT 'staged_changes', count(*), (SELECT count(*) FROM (DESCRIBE staged_changes)) FROM staged_changes
    UNION ALL SELECT 'change_log', count(*), (SELECT count(*) FROM (DESCRIBE change_log)) FROM change_log
    UNION ALL SELECT 'sync_jobs', count(*), (SELECT count(*) FROM (DESCRIBE sync_jobs)) FROM sync_jobs
    UNION ALL SELECT 'service_replies', count(*), (SELECT count(*) FROM (DESCRIBE service_replies)) FROM service_replies
)
SELECT table_name, row_count, column_count::INT AS column_count,
    table_name IN ('accounts', 'contacts', 'leads', 'deals') AS is_mirror,
    (SELECT count(*) FROM sync_jobs j WHERE j.table_name = s.table_name AND job_type <> 'upload') AS sync_count,
    (SELECT count(*) FROM landed_files WHERE target_table = s.table_name AND kind = 'upload') AS upload_count,
    (SELECT count(*) FROM staged_changes c WHERE c.table_name = s.table_name) AS staged_count
FROM sizes s (table_name, row_count, column_count)

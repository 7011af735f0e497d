SELECT table_name, count(*) AS pending_count, count(DISTINCT record_id) AS unique_records
FROM staged_changes WHERE change_type = 'enrich' AND review_status = 'pending' GROUP BY ALL

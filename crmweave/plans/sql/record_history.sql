SELECT table_name, record_id,
    row_number() OVER (PARTITION BY table_name, record_id ORDER BY detected_at DESC NULLS LAST, id DESC)::INT AS recency,
    id AS change_id, change_type, change_source, old_values, new_values, detected_at, processing_status
FROM change_log QUALIFY recency <= 50

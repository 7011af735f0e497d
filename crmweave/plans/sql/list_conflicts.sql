SELECT if(processed_at IS NULL, 'unresolved', 'resolved') AS conflict_state,
    row_number() OVER (PARTITION BY processed_at IS NULL ORDER BY detected_at DESC NULLS LAST, id DESC)::INT AS recency,
    id AS change_id, table_name, record_id, conflict_resolution, detected_at, processed_at
FROM change_log WHERE processing_status = 'conflict' QUALIFY recency <= 100

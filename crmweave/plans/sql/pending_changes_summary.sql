SELECT table_name, validation_status, review_status, push_status, count(*) AS change_count
FROM staged_changes GROUP BY ALL

WITH ranked AS (
    SELECT *, 'overall' AS list_scope, row_number() OVER (ORDER BY detected_at DESC NULLS LAST, id DESC) AS place
    FROM change_log
    UNION ALL
    SELECT *, 'per_table', row_number() OVER (PARTITION BY table_name ORDER BY detected_at DESC NULLS LAST, id DESC)
    FROM change_log
)
SELECT list_scope, id AS change_id, place::INT AS recency, table_name, record_id, change_type, new_values, detected_at
FROM ranked WHERE place <= 50

WITH records AS @live_rows,
keyed AS (
    SELECT table_name, 'email' AS field, id, [email] AS parts FROM records WHERE email <> ''
    UNION ALL SELECT table_name, 'phone', id, [phone] FROM records WHERE phone <> ''
    UNION ALL SELECT table_name, 'account_name', id, [account_name] FROM records WHERE account_name <> ''
    UNION ALL SELECT table_name, 'deal_name', id, [deal_name] FROM records WHERE deal_name <> ''
    UNION ALL SELECT table_name, 'name', id, [first_name, last_name] FROM records
        WHERE first_name IS NOT NULL AND last_name IS NOT NULL
)
SELECT table_name, field, id, array_to_string(parts, ' ') AS match_value,
    min(id) OVER same AS group_id, count(*) OVER same AS group_size
FROM keyed WINDOW same AS (PARTITION BY table_name, field, parts) QUALIFY group_size > 1

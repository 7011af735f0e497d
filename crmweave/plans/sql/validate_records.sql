WITH records AS @live_rows,
expected AS (
    SELECT table_name, id, 'source_id' AS column_name, source_id AS bad_value FROM records
    UNION ALL SELECT table_name, id, 'last_name', last_name FROM records WHERE table_name IN ('contacts', 'leads')
    UNION ALL SELECT table_name, id, 'company', company FROM records WHERE table_name = 'leads'
    UNION ALL SELECT table_name, id, 'account_name', account_name FROM records WHERE table_name = 'accounts'
    UNION ALL SELECT table_name, id, 'deal_name', deal_name FROM records WHERE table_name = 'deals'
    UNION ALL SELECT table_name, id, 'stage', stage FROM records WHERE table_name = 'deals'
)
SELECT table_name, id, column_name, if(column_name = 'source_id', 'unlinked', 'missing_required') AS issue, bad_value
FROM expected WHERE coalesce(bad_value, '') = ''
UNION ALL
SELECT table_name, id, 'email', 'invalid_email', email FROM records
WHERE email <> '' AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')

WITH records AS @live_rows,
keyed AS (
    SELECT table_name, 'phone_normalized' AS rule, id, regexp_replace(phone, '[^0-9+]', '', 'g') AS match_key
        FROM records WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 6
    UNION ALL SELECT table_name, 'email_local_part', id, lower(split_part(email, '@', 1))
        FROM records WHERE email LIKE '%@%'
    UNION ALL SELECT table_name, 'exact_name', id, lower(trim(concat(first_name, ' ', last_name), ' ')) FROM records
    UNION ALL SELECT table_name, 'exact_account', id, lower(trim(account_name, ' ')) FROM records
    UNION ALL SELECT table_name, 'exact_company', id, lower(trim(company, ' ')) FROM records
)
SELECT *, min(id) OVER same AS group_id, count(*) OVER same AS group_size
FROM keyed WHERE match_key <> '' WINDOW same AS (PARTITION BY table_name, rule, match_key) QUALIFY group_size > 1

SELECT lower(trim(email, ' ')) AS email_key, lower(trim(company, ' ')) AS company_key, count(*) AS records,
    list(id ORDER BY id) AS ids, list(DISTINCT email ORDER BY email) AS email_values,
    list(DISTINCT company ORDER BY company) AS company_values
FROM leads WHERE deleted_at IS NULL AND email_key <> '' AND company_key <> ''
GROUP BY ALL HAVING records > 1

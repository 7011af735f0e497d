SELECT email_key, company_key, unnest(ids) AS id, ids[1] AS group_id, records AS group_size FROM @composite_duplicates

WITH found AS (
    SELECT id,
        regexp_full_match(coalesce(contact_email, ''), '[\s\v\pZ\x1c-\x1f\x85]*')
            OR regexp_full_match(coalesce(company_name, ''), '[\s\v\pZ\x1c-\x1f\x85]*') AS blank,
        (
            SELECT min(l.id) FROM leads l
            WHERE l.deleted_at IS NULL AND lower(trim(l.email, ' ')) = lower(trim(p.contact_email, ' '))
                AND lower(trim(l.company, ' ')) = lower(trim(p.company_name, ' '))
        ) AS lead_id
    FROM prospects p
)
SELECT id, CASE WHEN blank THEN 'skipped' WHEN lead_id IS NULL THEN 'unique' ELSE 'duplicate' END AS dedup_status,
    CASE WHEN dedup_status = 'duplicate' THEN lead_id END AS dedup_match_id,
    CASE WHEN dedup_status = 'duplicate' THEN 'leads' END AS dedup_match_table
FROM found

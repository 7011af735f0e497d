SELECT id, first_name, last_name, title, email, description
FROM contacts
WHERE deleted_at IS NULL AND sync_status = 'synced' AND len(list_filter(
    [source_id, account_id, account_name, first_name, last_name, title, email, phone, department, lead_source,
     mailing_city, description, owner_id, owner_name, sync_status, source_created_by, source_modified_by],
    lambda cell: regexp_matches(cell, 'off.ce.*m', 'is'))) > 0

SELECT id, source_id, account_id, first_name, last_name, email, phone, custom_fields, sync_status, updated_at
FROM contacts
WHERE deleted_at IS NULL
    AND id IN (SELECT record_id FROM staged_changes WHERE table_name = 'contacts' AND review_status = 'pending')

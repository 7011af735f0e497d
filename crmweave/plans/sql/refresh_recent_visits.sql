SELECT source_id, 'contacts' AS parent_module, 'Contacts' AS se_module, parent_source_id, visited_page,
    visited_page_url, visit_source, time_spent, no_of_pages, visited_time, modified_time
FROM visit_feed
WHERE source_id <> '' AND parent_source_id IN (
    SELECT source_id FROM contacts
    WHERE deleted_at IS NULL AND source_id <> '' AND source_modified_time > TIMESTAMPTZ '2025-06-30 22:30:00+00'
)
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, delivery_id DESC) = 1

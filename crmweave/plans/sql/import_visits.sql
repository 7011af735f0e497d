WITH kept AS (
    SELECT DISTINCT * FROM visit_feed
    WHERE source_id <> ''
        AND parent_source_id IN (SELECT source_id FROM contacts WHERE deleted_at IS NULL AND source_id <> '')
)
SELECT source_id, 'contacts' AS parent_module, 'Contacts' AS se_module, parent_source_id, visited_page,
    visited_page_url, visit_source, time_spent, no_of_pages, visited_time, modified_time,
    count(*) OVER (PARTITION BY source_id) AS deliveries
FROM kept
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, delivery_id DESC) = 1

WITH records AS (SELECT * FROM @linked_records), held AS (
    SELECT table_name, id,
        unnest(['accounts', 'accounts', 'contacts', 'deals', 'quotes', 'sales_orders']) AS parent_table,
        unnest([parent_account_id, account_id, contact_id, deal_id, quote_id, sales_order_id]) AS reference
    FROM records
)
SELECT held.table_name, held.id, parent_table, min(parent.id) AS parent_id
FROM held JOIN records parent ON parent.table_name = parent_table AND parent.source_id = reference
WHERE reference <> '' GROUP BY ALL

SELECT * FROM (
    SELECT * FROM @mirror_rows WHERE table_name <> 'leads'
    UNION ALL BY NAME SELECT 'quotes' AS table_name, * FROM quotes
    UNION ALL BY NAME SELECT 'sales_orders' AS table_name, * FROM sales_orders
    UNION ALL BY NAME SELECT 'invoices' AS table_name, * FROM invoices
) WHERE deleted_at IS NULL

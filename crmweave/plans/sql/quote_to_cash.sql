WITH offers AS (FROM quotes WHERE deleted_at IS NULL),
ordered AS (
    SELECT *, (SELECT min(id) FROM offers WHERE source_id <> '' AND source_id = o.quote_id) AS offer
    FROM sales_orders o WHERE deleted_at IS NULL AND status IS DISTINCT FROM 'Cancelled'
), linked AS (
    SELECT *, (SELECT min(id) FROM ordered WHERE source_id <> '' AND source_id = i.sales_order_id) AS order_no
    FROM invoices i WHERE deleted_at IS NULL AND status IS DISTINCT FROM 'Cancelled'
), billed AS (
    SELECT linked.*, ordered.offer FROM linked LEFT JOIN ordered ON ordered.id = order_no
)
SELECT id, account_id, grand_total AS quoted_total,
    (SELECT count(*) FROM ordered WHERE offer IS NOT DISTINCT FROM q.id) AS order_count,
    (SELECT coalesce(sum(grand_total), 0) FROM ordered WHERE offer IS NOT DISTINCT FROM q.id)::DECIMAL(25, 2) AS ordered_total,
    (SELECT count(*) FROM billed WHERE offer IS NOT DISTINCT FROM q.id) AS invoice_count,
    (SELECT coalesce(sum(grand_total), 0) FROM billed WHERE offer IS NOT DISTINCT FROM q.id)::DECIMAL(25, 2) AS invoiced_total,
    (SELECT coalesce(sum(balance_due), 0) FROM billed WHERE offer IS NOT DISTINCT FROM q.id)::DECIMAL(25, 2) AS open_balance,
    (SELECT coalesce(sum(balance_due), 0) FROM billed WHERE offer IS NOT DISTINCT FROM q.id AND due_date < DATE '2025-07-01')
        ::DECIMAL(25, 2) AS overdue_balance
FROM (SELECT id, account_id, grand_total FROM offers UNION ALL SELECT NULL, NULL, NULL) q

WITH records AS @mirror_rows,
links AS (
    SELECT *, 'parent_account_id' AS column_name, parent_account_id AS link, 'accounts' AS target FROM records
    UNION ALL SELECT *, 'account_id', account_id, 'accounts' FROM records
    UNION ALL SELECT *, 'contact_id', contact_id, 'contacts' FROM records
)
SELECT l.table_name, l.id, l.column_name, l.link AS target_source_id, if(count(t.id) = 0, 'missing', 'deleted') AS problem
FROM links l LEFT JOIN records t ON t.table_name = l.target AND t.source_id = l.link
WHERE l.deleted_at IS NULL AND l.link <> ''
GROUP BY 1, 2, 3, 4 HAVING count(t.id) = count(t.deleted_at)

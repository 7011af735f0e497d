-- A ring can be entered only at a chosen record of its own, and a walk stops at the next chosen one.
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM @record_links), chosen AS (
    SELECT DISTINCT table_name, record_id AS id FROM staged_changes
    WHERE review_status = 'approved' AND change_type = 'delete'
), walks AS (
    SELECT table_name, id, table_name AS deleted_table, id AS deleted_id, 0 AS distance FROM chosen
    UNION
    SELECT links.table_name, links.id, deleted_table, deleted_id, distance + 1
    FROM walks JOIN links ON parent_table = walks.table_name AND parent_id = walks.id
    ANTI JOIN chosen ON chosen.table_name = links.table_name AND chosen.id = links.id
)
SELECT * FROM walks WHERE distance > 0
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY distance, deleted_table, deleted_id) = 1

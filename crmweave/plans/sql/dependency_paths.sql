-- Only accounts can form a ring, and no root leads into one, so walking down from the roots ends.
WITH RECURSIVE records AS (SELECT * FROM @linked_records), links AS MATERIALIZED (
    SELECT * FROM @record_links
), walks AS (
    SELECT table_name, id, 1 AS depth FROM records ANTI JOIN links USING (table_name, id)
    UNION
    SELECT links.table_name, links.id, depth + 1
    FROM walks JOIN links ON parent_table = walks.table_name AND parent_id = walks.id
), ancestors AS (
    SELECT * FROM links
    UNION
    SELECT below.table_name, below.id, links.parent_table, links.parent_id
    FROM ancestors below JOIN links ON links.table_name = below.parent_table AND links.id = below.parent_id
), depths AS (
    SELECT table_name, id, max(depth) AS depth FROM walks GROUP BY ALL
), rings AS (
    SELECT table_name, id, min(parent_id) AS ring_id FROM ancestors
    GROUP BY ALL HAVING bool_or(parent_table = table_name AND parent_id = id)
), below_rings AS (
    SELECT DISTINCT ancestors.table_name, ancestors.id, true AS below_ring
    FROM ancestors JOIN rings ON rings.table_name = parent_table AND rings.id = parent_id
), deepest AS (
    SELECT links.table_name, links.id, count(*) AS parents,
        first(parent_table ORDER BY depth DESC, parent_table) FILTER (depth IS NOT NULL) AS via_table,
        first(parent_id ORDER BY depth DESC, parent_table) FILTER (depth IS NOT NULL) AS via_id
    FROM links LEFT JOIN depths ON depths.table_name = parent_table AND depths.id = parent_id GROUP BY ALL
)
SELECT table_name, id, coalesce(parents, 0)::INT AS parents, depth, via_table, via_id, ring_id,
    below_ring IS NOT NULL AS below_ring
FROM records LEFT JOIN deepest USING (table_name, id) LEFT JOIN depths USING (table_name, id)
LEFT JOIN rings USING (table_name, id) LEFT JOIN below_rings USING (table_name, id)

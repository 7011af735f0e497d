SELECT table_name, count(nullif(source_id, '')) AS linked_rows, count(*) - linked_rows AS unlinked_rows
FROM @mirror_rows GROUP BY table_name

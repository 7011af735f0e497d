SELECT * FROM @mirror_rows WHERE deleted_at IS NULL

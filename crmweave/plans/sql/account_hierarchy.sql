SELECT id, path[1] AS root_id, len(path)::INT AS depth,
    coalesce(max(len(path)) OVER (PARTITION BY path[1]), 0)::INT AS longest_path
FROM accounts LEFT JOIN @account_paths USING (id) WHERE deleted_at IS NULL

SELECT scope AS table_name, count(id) AS records,
    count(*) FILTER (sync_status = 'synced') AS synced_records,
    count(*) FILTER (sync_status = 'pending') AS pending_records,
    count(*) FILTER (sync_status = 'modified') AS modified_records,
    count(*) FILTER (sync_status = 'conflict') AS conflict_records,
    count(*) FILTER (sync_status = 'error') AS error_records,
    count(*) FILTER (updated_at > TIMESTAMPTZ '2025-06-30 00:00:00+00') AS recent_24h,
    max(last_sync_at) AS last_sync
FROM (SELECT unnest(['accounts', 'contacts', 'leads', 'deals', 'total']) AS scope)
LEFT JOIN @live_rows r ON scope IN (r.table_name, 'total')
GROUP BY scope

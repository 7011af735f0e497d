SELECT DISTINCT delivery_id, source_id, se_module, coalesce(v.parent_module, lower(se_module)) AS parent_module,
    NULL::VARCHAR AS visitor_type, v.parent_module IS NULL AND se_module IS NOT NULL AS backfilled
FROM visit_feed v

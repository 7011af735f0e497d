WITH current_versions AS (
    SELECT * FROM visit_feed WHERE source_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY source_id ORDER BY modified_time DESC NULLS LAST, fetched_at DESC, delivery_id DESC) = 1
)
SELECT date_trunc('hour', visited_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS visit_hour, visit_source,
    count(*) AS visits, count(DISTINCT parent_source_id) AS visitors, coalesce(sum(no_of_pages), 0)::BIGINT AS pages,
    coalesce(sum(time_spent), 0) AS seconds_spent
FROM current_versions WHERE visited_time IS NOT NULL GROUP BY ALL

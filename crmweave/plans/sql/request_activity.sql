SELECT user_id, count(DISTINCT ts::DATE) AS session_count, min(ts) AS first_activity, max(ts) AS last_activity,
    count(*) AS total_requests, count(*) FILTER (event_type <> 'error') AS successful_requests,
    avg(value) FILTER (isfinite(value)) AS avg_response_ms
FROM events WHERE ts > TIMESTAMP '2024-01-08' GROUP BY ALL

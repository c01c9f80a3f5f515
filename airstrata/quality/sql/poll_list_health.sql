-- uses: classified_requests
WITH sensors AS (
    SELECT sensor_index, count(listed) AS list_entries, count(request_id) AS requests,
        count(request_id) FILTER (failure_class IS NULL) AS successes,
        max(polled_at) FILTER (failure_class IS NULL) AS last_success_at, count(*) FILTER (status = 404) AS not_found
    FROM (SELECT sensor_index, true AS listed FROM poll_list UNION ALL BY NAME SELECT * FROM classified_requests)
    GROUP BY ALL
)
SELECT * EXCLUDE (not_found),
    CASE
        WHEN list_entries = 0 THEN 'unlisted'
        WHEN requests = 0 THEN 'never_polled'
        WHEN successes > 0 THEN 'alive'
        WHEN not_found > requests / 2 THEN 'gone'
        ELSE 'failing'
    END AS verdict
FROM sensors

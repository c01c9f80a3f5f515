-- uses: classified_requests
SELECT polled_at, sensor_index, body AS payload
FROM classified_requests
WHERE sensor_index IN (SELECT sensor_index FROM poll_list)
QUALIFY row_number() OVER (PARTITION BY polled_at, sensor_index ORDER BY request_id) = 1 AND failure_class IS NULL

-- uses: classified_requests
SELECT request_id, polled_at, sensor_index, status, failure_class
FROM classified_requests
WHERE failure_class IS NOT NULL

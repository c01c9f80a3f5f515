-- uses: poll_and_land
SELECT row_number() OVER (ORDER BY polled_at, sensor_index) AS doc_id, payload, polled_at AS fetched_at
FROM poll_and_land

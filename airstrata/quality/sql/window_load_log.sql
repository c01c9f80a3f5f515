-- uses: checked_readings
WITH schedule AS (
    SELECT unnest(generate_series(epoch(min(window_start))::BIGINT, epoch(max(window_start))::BIGINT, 1800)) AS seconds
    FROM checked_readings
)
SELECT to_timestamp(seconds) AS window_start, to_timestamp(seconds + 1800) AS window_end, count(record_id) AS raw_rows,
    count(*) FILTER (is_valid) AS valid_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
    if(valid_rows > 0, 'success', 'no_data') AS status
FROM schedule LEFT JOIN checked_readings ON epoch(window_start) = seconds
GROUP BY seconds

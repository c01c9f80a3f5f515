SELECT sensor_index, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_readings
WHERE sensor_index > 0
GROUP BY sensor_index
QUALIFY estimated_rows * 100 >= total_rows

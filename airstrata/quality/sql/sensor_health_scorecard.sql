-- uses: checked_readings
SELECT sensor_index, utc_date, count(*) AS readings, count(*) FILTER (is_valid) AS valid_readings,
    count(DISTINCT floor(epoch(time_stamp) / 600)) / 144 AS coverage,
    count(*) FILTER (epoch(time_stamp) - epoch(data_time_stamp) > 600) AS stale_readings,
    count(*) FILTER (channel_flags > 0) AS flagged_readings,
    avg(confidence) FILTER (confidence BETWEEN 0 AND 100) AS confidence_avg
FROM checked_readings
WHERE sensor_index > 0
GROUP BY ALL

-- uses: scored_windows
SELECT avg(aqi) AS aqi_avg, count(DISTINCT sensor_index) AS active_sensors,
    coalesce(sum(measurements), 0)::BIGINT AS total_measurements
FROM scored_windows

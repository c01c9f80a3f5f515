-- uses: scored_windows
SELECT cell_minutes, floor(latitude / (cell_minutes / 60))::INTEGER AS cell_y,
    floor(longitude / (cell_minutes / 60))::INTEGER AS cell_x, utc_date,
    count(DISTINCT sensor_index) AS sensors, count(*) AS mart_rows, avg(aqi) AS aqi_avg, max(aqi) AS aqi_max
FROM (SELECT *, unnest([15, 60, 240]) AS cell_minutes FROM scored_windows)
GROUP BY ALL

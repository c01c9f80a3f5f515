-- uses: scored_windows
SELECT country_code, admin_area, city, to_timestamp(floor(window_no / 2) * 3600) AS period_start,
    avg(aqi) AS aqi_avg, count(*) AS mart_rows, count(DISTINCT sensor_index) AS sensors
FROM scored_windows
GROUP BY ALL

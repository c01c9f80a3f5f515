-- uses: scored_windows
WITH days AS (
    SELECT country_code, utc_date, avg(aqi) AS aqi_avg, count(*) AS mart_rows, count(DISTINCT sensor_index) AS sensors
    FROM scored_windows
    GROUP BY ALL
)
SELECT d.*, d.aqi_avg - p.aqi_avg AS aqi_change
FROM days d LEFT JOIN days p ON p.country_code = d.country_code AND p.utc_date = d.utc_date - 1

-- uses: scored_windows
SELECT country_code, admin_area, city, solar_hour, count(*) AS mart_rows, avg(aqi) AS aqi_avg, median(aqi) AS aqi_median
FROM scored_windows
GROUP BY ALL

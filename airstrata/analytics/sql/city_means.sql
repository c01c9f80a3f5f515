-- uses: scored_windows
SELECT country_code, admin_area, city, sum(aqi)::DOUBLE / count(*) AS aqi_avg, count(*) AS mart_rows
FROM scored_windows
GROUP BY ALL

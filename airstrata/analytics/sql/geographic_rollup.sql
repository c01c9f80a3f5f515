-- uses: scored_windows
SELECT
    CASE grouping(country_code, admin_area, city) WHEN 0 THEN 'city' WHEN 1 THEN 'area' WHEN 3 THEN 'country'
        ELSE 'network' END
        AS geo_level,
    country_code, admin_area, city, count(DISTINCT sensor_index) AS sensors, sum(measurements)::BIGINT AS measurements,
    sum(exceed_35_cnt)::BIGINT AS exceedances, avg(aqi) AS aqi_avg, max(aqi) AS aqi_max
FROM scored_windows
GROUP BY ROLLUP (country_code, admin_area, city)

-- uses: sensor_map
SELECT aqi_category, count(*) AS sensors, count(*) / (SELECT count(*) FROM sensor_map) AS sensor_share
FROM sensor_map
GROUP BY aqi_category

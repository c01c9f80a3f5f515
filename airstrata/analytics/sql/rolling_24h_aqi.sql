-- uses: scored_windows, joined_records, aqi_by_tenths
WITH spans AS (
    SELECT w.sensor_index, w.window_start, count(DISTINCT r.window_no) AS window_count, count(*) AS measurements,
        avg(r.pm2_5) AS pm2_5, sum(r.pm2_5::VARCHAR::DECIMAL(9, 3) * 1000)::BIGINT // (100 * count(*)) AS tenths
    FROM scored_windows w
    JOIN joined_records r ON r.sensor_index = w.sensor_index AND r.window_no BETWEEN w.window_no - 47 AND w.window_no
    GROUP BY ALL
)
SELECT sensor_index, window_start, window_count, measurements,
    if(window_count >= 36, pm2_5, NULL) AS pm2_5_24h, if(window_count >= 36, aqi, NULL) AS aqi_24h
FROM spans JOIN aqi_by_tenths USING (tenths)

-- uses: joined_records, aqi_by_tenths
WITH hours AS (
    SELECT sensor_index, floor(window_no / 2) AS hour_no, avg(pm2_5) AS pm2_5 FROM joined_records GROUP BY ALL
),
spans AS (
    SELECT h.sensor_index, h.hour_no, h.hour_no - e.hour_no AS age, e.pm2_5,
        greatest(min(e.pm2_5) OVER span / nullif(max(e.pm2_5) OVER span, 0), 0.5) ^ age AS weight
    FROM hours h JOIN hours e ON e.sensor_index = h.sensor_index AND h.hour_no - e.hour_no BETWEEN 0 AND 11
    WINDOW span AS (PARTITION BY h.sensor_index, h.hour_no)
),
means AS (
    SELECT sensor_index, to_timestamp(hour_no * 3600) AS hour_start, count(*) AS hours_used,
        CASE WHEN count(*) FILTER (age < 3) >= 2 THEN sum(weight * pm2_5) / sum(weight) END AS pm2_5_nowcast
    FROM spans
    GROUP BY sensor_index, hour_no
)
SELECT means.*, aqi AS aqi_nowcast FROM means LEFT JOIN aqi_by_tenths ON tenths = floor(pm2_5_nowcast * 10 + 1e-9)

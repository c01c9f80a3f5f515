-- uses: timely_rows
-- A stretch ends with each reading that would clear an alert, so it holds at most one alert.
WITH stretches AS (
    SELECT *, count(*) FILTER (pm2_5 <= 25) OVER (PARTITION BY sensor_index ORDER BY time_stamp DESC, record_id DESC)
        AS stretch
    FROM timely_rows
),
alerted AS (
    SELECT * FROM stretches
    QUALIFY max(pm2_5) OVER (PARTITION BY sensor_index, stretch ORDER BY time_stamp, record_id) > 35
)
SELECT sensor_index, first(record_id ORDER BY time_stamp, record_id) AS record_id, min(time_stamp) AS opened_at,
    max(time_stamp) FILTER (pm2_5 <= 25) AS cleared_at, count(*) FILTER (pm2_5 > 25) AS readings,
    max(pm2_5) AS peak_pm2_5
FROM alerted
GROUP BY sensor_index, stretch

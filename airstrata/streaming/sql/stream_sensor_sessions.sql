-- uses: timely_rows
WITH gaps AS (
    SELECT *, epoch(time_stamp) - epoch(lag(time_stamp) OVER (PARTITION BY sensor_index ORDER BY time_stamp, record_id))
        AS gap
    FROM timely_rows
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY sensor_index ORDER BY time_stamp, record_id) AS session_no
    FROM gaps
)
SELECT sensor_index, min(time_stamp) AS first_seen, max(time_stamp) AS last_seen, count(*) AS readings,
    avg(pm2_5) AS pm2_5_avg
FROM numbered
GROUP BY sensor_index, session_no

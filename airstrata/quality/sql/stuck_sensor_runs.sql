-- uses: valid_rows
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_index ORDER BY time_stamp, record_id)
        - row_number() OVER (PARTITION BY sensor_index, pm2_5_a, pm2_5_b ORDER BY time_stamp, record_id) AS run
    FROM valid_rows
)
SELECT sensor_index, min(time_stamp) AS run_start, max(time_stamp) AS run_end, count(*) AS readings, pm2_5_a, pm2_5_b
FROM numbered
GROUP BY sensor_index, pm2_5_a, pm2_5_b, run
HAVING readings >= 6 AND epoch(run_end) - epoch(run_start) >= 3600

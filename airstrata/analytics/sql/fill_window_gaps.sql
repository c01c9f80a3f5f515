-- uses: scored_windows
WITH grid AS (
    SELECT sensor_index, unnest(generate_series(min(window_no), max(window_no))) AS window_no
    FROM scored_windows
    GROUP BY sensor_index
),
filled AS (
    SELECT g.sensor_index, g.window_no, b.pm2_5_avg AS earlier, a.pm2_5_avg AS later,
        g.window_no - b.window_no AS step, a.window_no - b.window_no AS steps
    FROM grid g
    ASOF JOIN scored_windows b ON b.sensor_index = g.sensor_index AND g.window_no >= b.window_no
    ASOF JOIN scored_windows a ON a.sensor_index = g.sensor_index AND g.window_no <= a.window_no
)
SELECT sensor_index, to_timestamp(window_no * 1800) AS window_start,
    CASE WHEN steps = 0 THEN earlier WHEN steps <= 5 THEN earlier + (later - earlier) * step / steps END AS pm2_5,
    CASE WHEN steps = 0 THEN 'measured' WHEN steps <= 5 THEN 'interpolated' ELSE 'missing' END AS fill_status
FROM filled

-- uses: scored_windows
WITH high AS (
    SELECT *,
        lag(window_no) OVER (PARTITION BY sensor_index ORDER BY window_no) IS DISTINCT FROM window_no - 1 AS is_start
    FROM scored_windows
    WHERE aqi > 100
),
numbered AS (SELECT *, count_if(is_start) OVER (PARTITION BY sensor_index ORDER BY window_no) AS episode FROM high)
SELECT sensor_index, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS window_count,
    max(aqi) AS peak_aqi, first(window_start ORDER BY aqi DESC, window_no) AS peak_window,
    sum(exceed_35_cnt)::BIGINT AS exceedances
FROM numbered
GROUP BY sensor_index, episode
HAVING count(*) >= 2

-- uses: scored_windows, aqi_by_tenths
WITH corrected AS (
    SELECT sensor_index, window_start, pm2_5_avg, aqi,
        greatest(0.524 * (pm2_5_a_avg + pm2_5_b_avg) / 2 - 0.0862 * humidity_avg + 5.75, 0) AS corrected_pm2_5
    FROM scored_windows
)
SELECT corrected.*, s.aqi AS corrected_aqi
FROM corrected JOIN aqi_by_tenths s ON tenths = floor(corrected_pm2_5 * 10 + 1e-9)

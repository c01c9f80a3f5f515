-- uses: scored_windows
SELECT sensor_index, count(*) AS window_count,
    avg(abs(pm2_5_a_avg - pm2_5_b_avg)) AS gap_avg, max(abs(pm2_5_a_avg - pm2_5_b_avg)) AS gap_max
FROM scored_windows
GROUP BY ALL

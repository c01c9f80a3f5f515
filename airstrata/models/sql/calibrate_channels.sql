SELECT sensor_index, count(*) AS readings,
    CASE WHEN max(pm2_5_a) > min(pm2_5_a) THEN regr_slope(pm2_5_b, pm2_5_a) END AS slope,
    CASE WHEN max(pm2_5_a) > min(pm2_5_a) THEN regr_intercept(pm2_5_b, pm2_5_a) END AS intercept,
    CASE WHEN max(pm2_5_a) > min(pm2_5_a) AND max(pm2_5_b) > min(pm2_5_b)
        THEN regr_r2(pm2_5_b, pm2_5_a) END AS r_squared
FROM raw_readings
WHERE sensor_index > 0 AND pm2_5_a BETWEEN 0 AND 500 AND pm2_5_b BETWEEN 0 AND 500
GROUP BY sensor_index
HAVING count(*) >= 10

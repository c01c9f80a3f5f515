-- uses: scored_windows
SELECT window_start, window_end, sensor_index, city, admin_area, country_code, latitude, longitude, measurements,
    pm2_5_avg, pm2_5_a_avg, pm2_5_b_avg, pm2_5_alt_avg, pm2_5_max, pm2_5_min, exceed_35_cnt, pm1_0_avg, pm10_0_avg,
    temperature_avg, humidity_avg, pressure_avg, confidence_avg, aqi
FROM scored_windows

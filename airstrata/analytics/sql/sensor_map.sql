-- uses: scored_windows
SELECT sensor_index, city, admin_area, country_code, latitude, longitude, window_start, pm2_5_avg, aqi, aqi_category
FROM scored_windows
QUALIFY window_no = max(window_no) OVER (PARTITION BY sensor_index)

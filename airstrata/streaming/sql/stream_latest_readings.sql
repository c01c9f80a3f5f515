-- uses: valid_rows, score_aqi
SELECT sensor_index, record_id, time_stamp, latitude, longitude, v.pm2_5, aqi,
    count(*) OVER (PARTITION BY sensor_index) AS readings
FROM valid_rows v JOIN score_aqi USING (record_id)
QUALIFY row_number() OVER (PARTITION BY sensor_index ORDER BY time_stamp DESC, record_id DESC) = 1

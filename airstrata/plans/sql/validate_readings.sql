-- uses: valid_rows
SELECT record_id, sensor_index, name, location_type, latitude, longitude, channel_flags, confidence,
    humidity, temperature, pressure, pm1_0, pm2_5, pm2_5_a, pm2_5_b, pm2_5_alt, pm10_0, time_stamp
FROM valid_rows

-- uses: merged_records, upsert_weather, upsert_particles, insert_new_sensors, insert_new_locations
SELECT record_id, time_stamp, sensor_index, name, location_type, latitude, longitude, channel_flags, confidence,
    humidity, temperature, pressure, pm1_0, pm2_5, pm2_5_a, pm2_5_b, pm2_5_alt, pm10_0, city, admin_area, country_code
FROM merged_records
LEFT JOIN upsert_weather USING (record_id)
LEFT JOIN upsert_particles USING (record_id)
LEFT JOIN insert_new_sensors USING (sensor_index)
LEFT JOIN insert_new_locations USING (sensor_index)

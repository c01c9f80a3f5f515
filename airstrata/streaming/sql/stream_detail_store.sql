-- uses: merged_records, upsert_weather, upsert_particles
SELECT record_id, sensor_index, time_stamp, humidity, temperature, pressure, pm1_0, pm2_5, pm2_5_a, pm2_5_b, pm2_5_alt,
    pm10_0
FROM merged_records LEFT JOIN upsert_weather USING (record_id) LEFT JOIN upsert_particles USING (record_id)

SELECT record_id, sensor_index, time_stamp, r.load_ts, location_type, confidence, latitude, longitude,
    coalesce(city, '') AS city, coalesce(admin_area, '') AS admin_area, coalesce(country_code, '') AS country_code,
    humidity, temperature, pressure, pm1_0, pm2_5, pm2_5_a, pm2_5_b, pm2_5_alt, pm10_0,
    floor(epoch(time_stamp) / 1800)::BIGINT AS window_no
FROM dds_records r
JOIN dds_weather USING (record_id)
JOIN dds_particles USING (record_id)
JOIN dds_sensors USING (sensor_index)
JOIN dds_locations USING (sensor_index)

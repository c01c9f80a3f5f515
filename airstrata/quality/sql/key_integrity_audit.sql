SELECT 'dds_records' AS table_name, 'repeated_key' AS problem, record_id AS key_value
FROM dds_records GROUP BY record_id HAVING count(*) > 1
UNION SELECT 'dds_weather', 'repeated_key', record_id FROM dds_weather GROUP BY record_id HAVING count(*) > 1
UNION SELECT 'dds_particles', 'repeated_key', record_id FROM dds_particles GROUP BY record_id HAVING count(*) > 1
UNION SELECT 'dds_sensors', 'repeated_key', sensor_index FROM dds_sensors GROUP BY sensor_index HAVING count(*) > 1
UNION SELECT 'dds_locations', 'repeated_key', sensor_index FROM dds_locations GROUP BY sensor_index HAVING count(*) > 1
UNION SELECT 'dds_records', 'no_sensor', record_id FROM dds_records ANTI JOIN dds_sensors USING (sensor_index)
UNION SELECT 'dds_records', 'no_weather', record_id FROM dds_records ANTI JOIN dds_weather USING (record_id)
UNION SELECT 'dds_records', 'no_particles', record_id FROM dds_records ANTI JOIN dds_particles USING (record_id)
UNION SELECT 'dds_weather', 'no_record', record_id FROM dds_weather ANTI JOIN dds_records USING (record_id)
UNION SELECT 'dds_particles', 'no_record', record_id FROM dds_particles ANTI JOIN dds_records USING (record_id)
UNION SELECT 'dds_sensors', 'no_location', sensor_index FROM dds_sensors ANTI JOIN dds_locations USING (sensor_index)
UNION SELECT 'dds_locations', 'no_sensor', sensor_index FROM dds_locations ANTI JOIN dds_sensors USING (sensor_index)

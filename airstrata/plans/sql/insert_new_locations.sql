-- uses: geocode_sensors
SELECT * FROM dds_locations
UNION ALL
SELECT sensor_index, latitude, longitude, city, admin_area, country_code, TIMESTAMPTZ '2026-07-04 00:00:00+00'
FROM geocode_sensors ANTI JOIN dds_locations USING (sensor_index)

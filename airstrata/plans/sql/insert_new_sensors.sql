-- uses: valid_rows
SELECT * FROM dds_sensors
UNION ALL
SELECT sensor_index, name, location_type, channel_flags, confidence, TIMESTAMPTZ '2026-07-04 00:00:00+00'
FROM valid_rows ANTI JOIN dds_sensors USING (sensor_index)
QUALIFY row_number() OVER (PARTITION BY sensor_index ORDER BY window_start, record_id) = 1

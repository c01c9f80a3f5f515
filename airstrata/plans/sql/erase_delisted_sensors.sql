-- uses: build_mart
WITH record_owners AS (
    SELECT record_id, sensor_index FROM dds_records
    UNION SELECT record_id, sensor_index FROM raw_readings ANTI JOIN dds_records USING (record_id)
),
owned(table_name, owner) AS (
    SELECT 'sensor_docs', TRY_CAST(TRY_CAST(payload AS JSON) ->> '/sensor/sensor_index' AS BIGINT) FROM sensor_docs
    UNION ALL SELECT 'raw_readings', sensor_index FROM raw_readings
    UNION ALL SELECT 'dds_sensors', sensor_index FROM dds_sensors
    UNION ALL SELECT 'dds_locations', sensor_index FROM dds_locations
    UNION ALL SELECT 'dds_records', sensor_index FROM dds_records
    UNION ALL SELECT 'dds_weather', sensor_index FROM dds_weather LEFT JOIN record_owners USING (record_id)
    UNION ALL SELECT 'dds_particles', sensor_index FROM dds_particles LEFT JOIN record_owners USING (record_id)
    UNION ALL SELECT 'mart', sensor_index FROM build_mart
)
SELECT table_name, if(owner > 0, owner, NULL) AS sensor_index, count(*) AS rows_before,
    count(*) FILTER (coalesce(owner, 0) <= 0 OR owner IN (SELECT sensor_index FROM poll_list)) AS rows_after
FROM owned
GROUP BY 1, 2

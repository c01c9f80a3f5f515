-- uses: valid_rows
SELECT * FROM dds_records
UNION ALL
SELECT record_id, sensor_index, time_stamp, TIMESTAMPTZ '2026-07-04 00:00:00+00'
FROM valid_rows ANTI JOIN dds_records USING (record_id)

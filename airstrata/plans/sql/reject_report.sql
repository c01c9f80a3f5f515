-- uses: checked_readings
SELECT record_id, sensor_index, time_stamp, failed_fields,
    len(string_split(failed_fields, ','))::INTEGER AS failed_count
FROM checked_readings
WHERE NOT is_valid

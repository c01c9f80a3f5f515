SELECT record_id, sensor_index, time_stamp, copies, last_load_ts
FROM (
    SELECT * EXCLUDE (record_id, load_ts), min(record_id) AS record_id, count(*) AS copies, max(load_ts) AS last_load_ts
    FROM raw_readings
    GROUP BY ALL
)

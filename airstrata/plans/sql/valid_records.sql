-- uses: valid_rows
SELECT record_id, sensor_index, time_stamp, load_ts FROM valid_rows

-- uses: validate_readings
SELECT *,
    strftime(make_timestamp(epoch_us(time_stamp)), '%Y-%m-%dT%H:%M:%S+00:00') AS time_stamp_text,
    epoch(time_stamp)::BIGINT AS epoch_seconds
FROM validate_readings

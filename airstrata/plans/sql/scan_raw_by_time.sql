SELECT *
FROM raw_readings
WHERE time_stamp >= TIMESTAMPTZ '2026-07-01 06:00:00+00' AND time_stamp < TIMESTAMPTZ '2026-07-02 06:00:00+00'

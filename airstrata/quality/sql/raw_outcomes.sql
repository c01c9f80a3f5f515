-- uses: checked_readings
SELECT c.*,
    CASE
        WHEN NOT is_valid AND coalesce(r.record_id, w.record_id, p.record_id) IS NOT NULL THEN 'stored_but_invalid'
        WHEN NOT is_valid THEN 'rejected'
        WHEN coalesce(r.record_id, w.record_id, p.record_id) IS NULL THEN 'pending'
        WHEN r.record_id IS NULL OR w.record_id IS NULL OR p.record_id IS NULL THEN 'incomplete'
        WHEN (c.sensor_index, c.time_stamp) = (r.sensor_index, r.time_stamp)
            AND (c.humidity, c.temperature, c.pressure) = (w.humidity, w.temperature, w.pressure)
            AND (c.pm1_0, c.pm2_5, c.pm2_5_a, c.pm2_5_b, c.pm2_5_alt, c.pm10_0)
                = (p.pm1_0, p.pm2_5, p.pm2_5_a, p.pm2_5_b, p.pm2_5_alt, p.pm10_0) THEN 'matches'
        ELSE 'differs'
    END AS outcome
FROM checked_readings c
LEFT JOIN dds_records r ON r.record_id = c.record_id
LEFT JOIN dds_weather w ON w.record_id = c.record_id
LEFT JOIN dds_particles p ON p.record_id = c.record_id

SELECT record_id, sensor_index, time_stamp, humidity, temperature, pressure, pm1_0, pm2_5, pm2_5_a, pm2_5_b, pm2_5_alt,
    pm10_0
FROM dds_records r JOIN dds_weather w USING (record_id) JOIN dds_particles p USING (record_id)
WHERE abs(epoch_us(w.load_ts) - epoch_us(r.load_ts)) <= 600000000
    AND abs(epoch_us(p.load_ts) - epoch_us(r.load_ts)) <= 600000000

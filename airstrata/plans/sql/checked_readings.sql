SELECT *,
    concat_ws(',',
        if(channel_flags >= 0, NULL, 'channel_flags'),
        if(confidence BETWEEN 60 AND 100, NULL, 'confidence'),
        if(humidity BETWEEN 0 AND 100, NULL, 'humidity'),
        if(abs(latitude) <= 90, NULL, 'latitude'),
        if(location_type IN (0, 1), NULL, 'location_type'),
        if(abs(longitude) <= 180, NULL, 'longitude'),
        if(length(name) <= 64, NULL, 'name'),
        if(pm10_0 >= 0 AND NOT isnan(pm10_0), NULL, 'pm10_0'),
        if(pm1_0 >= 0 AND NOT isnan(pm1_0), NULL, 'pm1_0'),
        if(pm2_5 BETWEEN 0 AND 500, NULL, 'pm2_5'),
        if(pm2_5_a BETWEEN 0 AND 500, NULL, 'pm2_5_a'),
        if(pm2_5_alt BETWEEN 0 AND 500, NULL, 'pm2_5_alt'),
        if(pm2_5_b BETWEEN 0 AND 500, NULL, 'pm2_5_b'),
        if(pressure > 0 AND NOT isnan(pressure), NULL, 'pressure'),
        if(record_id > 0, NULL, 'record_id'),
        if(sensor_index > 0, NULL, 'sensor_index'),
        if(temperature BETWEEN -76 AND 176, NULL, 'temperature'),
        if(time_stamp IS NOT NULL, NULL, 'time_stamp')
    ) AS failed_fields,
    failed_fields = '' AS is_valid,
    to_timestamp(floor(epoch(time_stamp) / 1800) * 1800) AS window_start,
    make_timestamp(epoch_us(time_stamp))::DATE AS utc_date
FROM raw_readings

-- uses: timely_rows, aqi_by_tenths
WITH windowed AS (
    SELECT coalesce(country_code, '') AS country_code, coalesce(admin_area, '') AS admin_area,
        coalesce(city, '') AS city,
        (floor(epoch(time_stamp) / 600) - unnest(range(6))) * 600 AS seconds, pm2_5
    FROM timely_rows JOIN dds_locations USING (sensor_index)
),
windows AS (
    SELECT country_code, admin_area, city, to_timestamp(seconds) AS window_start,
        to_timestamp(seconds + 3600) AS window_end,
        count(*) AS measurements, count(*) FILTER (pm2_5 > 35) AS exceed_35_cnt, avg(pm2_5) AS pm2_5_avg,
        sum(pm2_5::VARCHAR::DECIMAL(9, 3) * 1000)::BIGINT // (100 * count(*)) AS tenths
    FROM windowed
    GROUP BY ALL
)
SELECT * EXCLUDE (tenths, aqi_category) FROM windows JOIN aqi_by_tenths USING (tenths)

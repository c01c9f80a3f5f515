-- uses: joined_records, aqi_by_tenths
WITH windows AS (
    SELECT sensor_index, city, admin_area, country_code, latitude, longitude, location_type, window_no,
        count(*) AS measurements,
        avg(COLUMNS('^(pm.*|temperature|humidity|pressure|confidence)$')) AS "\1_avg",
        max(pm2_5) AS pm2_5_max,
        min(pm2_5) AS pm2_5_min,
        count_if(pm2_5 > 35)::BIGINT AS exceed_35_cnt,
        sum(pm2_5::VARCHAR::DECIMAL(9, 3) * 1000)::BIGINT AS thousandths,
        min(load_ts) AS first_load,
        max(load_ts) AS last_load
    FROM joined_records
    GROUP BY ALL
)
SELECT *,
    to_timestamp(window_no * 1800) AS window_start,
    to_timestamp(window_no * 1800 + 1800) AS window_end,
    make_timestamp(window_no * 1800000000)::DATE AS utc_date,
    ((floor(window_no / 2) + floor((longitude + 7.5) / 15)) % 24 + 24)::INTEGER % 24 AS solar_hour
FROM windows JOIN aqi_by_tenths ON tenths = thousandths // (100 * measurements)

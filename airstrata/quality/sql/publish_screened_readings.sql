-- uses: checked_readings, aqi_by_tenths
WITH originals AS (
    SELECT * EXCLUDE (record_id, load_ts), min(record_id) AS record_id FROM checked_readings WHERE is_valid GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_index ORDER BY time_stamp, record_id)
        - row_number() OVER (PARTITION BY sensor_index, pm2_5_a, pm2_5_b ORDER BY time_stamp, record_id) AS run
    FROM originals
),
moving AS (
    SELECT * FROM numbered
    WINDOW same AS (PARTITION BY sensor_index, pm2_5_a, pm2_5_b, run)
    QUALIFY count(*) OVER same < 6 OR max(epoch(time_stamp)) OVER same - min(epoch(time_stamp)) OVER same < 3600
),
spikes AS (
    SELECT r.record_id
    FROM moving r
    JOIN moving c
        ON c.sensor_index = r.sensor_index AND abs(epoch(c.time_stamp) - epoch(r.time_stamp)) BETWEEN 300 AND 1800
    WHERE r.pm2_5 > 35
    GROUP BY r.record_id, r.time_stamp, r.pm2_5
    HAVING r.pm2_5 >= 4 * max(c.pm2_5) AND min(c.time_stamp) < r.time_stamp AND max(c.time_stamp) > r.time_stamp
),
judged AS (
    SELECT *,
        CASE
            WHEN NOT is_valid THEN 'invalid'
            WHEN record_id NOT IN (SELECT record_id FROM originals) THEN 'copy'
            WHEN record_id NOT IN (SELECT record_id FROM moving) THEN 'stuck'
            WHEN record_id IN (SELECT record_id FROM spikes) THEN 'spike'
        END AS stage
    FROM checked_readings
),
days AS (
    SELECT sensor_index, utc_date,
        count(*) FILTER (stage = 'invalid') AS invalid_rows,
        count(*) FILTER (stage = 'copy') AS copy_rows,
        count(*) FILTER (stage = 'stuck') AS stuck_rows,
        count(*) FILTER (stage = 'spike') AS spike_rows,
        count(kept_pm2_5) AS kept_rows,
        avg(kept_pm2_5) AS pm2_5_avg,
        sum(kept_pm2_5::VARCHAR::DECIMAL(9, 3) * 1000)::BIGINT AS thousandths,
        count(*) FILTER (kept_pm2_5 > 35) AS exceed_35_cnt
    FROM (SELECT *, if(stage IS NULL, pm2_5, NULL) AS kept_pm2_5 FROM judged)
    WHERE sensor_index > 0
    GROUP BY ALL
)
SELECT days.* EXCLUDE (thousandths, exceed_35_cnt), aqi, exceed_35_cnt
FROM days LEFT JOIN aqi_by_tenths ON tenths = thousandths // (100 * kept_rows)

WITH times AS (SELECT DISTINCT sensor_index, time_stamp FROM raw_readings WHERE sensor_index > 0)
SELECT sensor_index, time_stamp AS last_seen,
    lead(time_stamp) OVER (PARTITION BY sensor_index ORDER BY time_stamp) AS next_seen,
    (epoch(coalesce(next_seen, (SELECT max(time_stamp) FROM raw_readings))) - epoch(last_seen))::BIGINT
        AS silent_seconds
FROM times
QUALIFY silent_seconds > 1800

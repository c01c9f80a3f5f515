-- uses: valid_rows
WITH changes AS (
    SELECT *,
        (name, location_type, latitude, longitude) IS DISTINCT FROM lag((name, location_type, latitude, longitude))
        OVER (PARTITION BY sensor_index ORDER BY time_stamp, record_id) AS is_start
    FROM valid_rows
),
numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY sensor_index ORDER BY time_stamp, record_id)::INTEGER AS version_no
    FROM changes
)
SELECT sensor_index, version_no, name, location_type, latitude, longitude, min(time_stamp) AS valid_from,
    lead(min(time_stamp)) OVER (PARTITION BY sensor_index ORDER BY version_no) AS valid_to, count(*) AS readings
FROM numbered
GROUP BY sensor_index, version_no, name, location_type, latitude, longitude

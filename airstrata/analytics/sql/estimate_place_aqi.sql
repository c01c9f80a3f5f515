-- uses: scored_windows
WITH days AS (
    SELECT sensor_index, utc_date, avg(aqi) AS aqi FROM scored_windows WHERE location_type = 0 GROUP BY ALL
),
distances AS (
    SELECT place_id, sensor_index,
        2 * 6371 * asin(sqrt(sin(radians(lat - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ^ 2)) AS km
    FROM places JOIN dds_locations ON lat BETWEEN latitude - 1 AND latitude + 1
),
nearest AS (
    SELECT *, 1 / greatest(km, 1) ^ 2 AS weight
    FROM distances JOIN days USING (sensor_index)
    WHERE km <= 50
    QUALIFY row_number() OVER (PARTITION BY place_id, utc_date ORDER BY km, sensor_index) <= 5
)
SELECT place_id, utc_date, count(*)::INTEGER AS sensors_used, min(km) AS nearest_km,
    sum(weight * aqi) / sum(weight) AS aqi_estimate
FROM nearest
GROUP BY ALL

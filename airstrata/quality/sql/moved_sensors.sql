-- uses: valid_rows
WITH latest AS (
    SELECT sensor_index, v.latitude, v.longitude,
        2 * 6371 * asin(sqrt(least(1, sin(radians(v.latitude - l.latitude) / 2) ^ 2
            + cos(radians(l.latitude)) * cos(radians(v.latitude)) * sin(radians(v.longitude - l.longitude) / 2) ^ 2)))
                AS moved_km,
        l.city AS stored_city
    FROM valid_rows v JOIN dds_locations l USING (sensor_index)
    QUALIFY row_number() OVER (PARTITION BY sensor_index ORDER BY time_stamp DESC, record_id DESC) = 1
),
nearest AS (
    SELECT latest.*,
        arg_min(place_id, ((lat - latitude) * (lat - latitude) + (lon - longitude) * (lon - longitude), place_id))
            AS place_id
    FROM latest, places
    WHERE moved_km > 1
    GROUP BY ALL
)
SELECT nearest.*, city AS new_city FROM nearest JOIN places USING (place_id)

-- uses: valid_rows
WITH positions AS (
    SELECT sensor_index, latitude, longitude
    FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY sensor_index ORDER BY window_start, record_id DESC) = 1
),
nearest AS (
    SELECT sensor_index, latitude, longitude,
        arg_min(place_id, ((lat - latitude) * (lat - latitude) + (lon - longitude) * (lon - longitude), place_id))
            AS place_id
    FROM positions, places
    GROUP BY ALL
)
SELECT nearest.*, city, admin_area, country_code FROM nearest JOIN places USING (place_id)

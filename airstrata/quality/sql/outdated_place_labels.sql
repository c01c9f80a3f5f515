WITH nearest AS (
    SELECT sensor_index,
        arg_min(place_id, ((lat - latitude) * (lat - latitude) + (lon - longitude) * (lon - longitude), place_id))
            AS place_id
    FROM dds_locations, places
    GROUP BY ALL
)
SELECT sensor_index, latitude, longitude, l.city AS stored_city, l.admin_area AS stored_admin_area,
    l.country_code AS stored_country_code, place_id, p.city, p.admin_area, p.country_code
FROM dds_locations l JOIN nearest USING (sensor_index) JOIN places p USING (place_id)
WHERE (l.city, l.admin_area, l.country_code) IS DISTINCT FROM (p.city, p.admin_area, p.country_code)

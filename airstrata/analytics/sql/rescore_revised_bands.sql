-- uses: scored_windows, aqi_categories
-- The EPA's 2024 bands: concentration range in tenths, then index range.
WITH bands(low, high, low_index, high_index) AS (
    VALUES (0, 90, 0, 50), (91, 354, 51, 100), (355, 554, 101, 150), (555, 1254, 151, 200),
        (1255, 2254, 201, 300), (2255, 3254, 301, 500)
),
rescored AS (
    SELECT *,
        coalesce(round_even((high_index - low_index) * (tenths - low) / (high - low) + low_index, 0), 500)::INTEGER
            AS revised_aqi
    FROM scored_windows LEFT JOIN bands ON tenths BETWEEN low AND high
)
SELECT sensor_index, window_start, r.aqi, revised_aqi, r.aqi_category <> c.aqi_category AS category_changed
FROM rescored r JOIN aqi_categories c ON c.aqi = r.revised_aqi

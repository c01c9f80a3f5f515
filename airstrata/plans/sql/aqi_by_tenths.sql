-- uses: aqi_categories
-- The EPA's 2012 bands: concentration range in tenths, then index range.
WITH bands(low, high, low_index, high_index) AS (
    VALUES (0, 120, 0, 50), (121, 354, 51, 100), (355, 554, 101, 150), (555, 1504, 151, 200),
        (1505, 2504, 201, 300), (2505, 3504, 301, 400), (3505, 5004, 401, 500)
),
scale AS (
    SELECT range AS tenths,
        round_even((high_index - low_index) * (range - low) / (high - low) + low_index, 0)::INTEGER AS aqi
    FROM range(5005) JOIN bands ON range BETWEEN low AND high
)
SELECT * FROM scale JOIN aqi_categories USING (aqi)

-- uses: joined_records
WITH sensor_days AS (
    SELECT country_code, admin_area, city, sensor_index, floor(window_no / 48) AS day_no,
        avg(pm2_5::VARCHAR::DECIMAL(9, 3)) AS pm2_5
    FROM joined_records
    WHERE location_type = 0
    GROUP BY ALL
    HAVING count(DISTINCT window_no) >= 36
)
SELECT country_code, admin_area, city, count(DISTINCT day_no) AS days_judged,
    count(DISTINCT day_no) FILTER (pm2_5 > 35) AS days_over_limit, max(pm2_5) AS worst_daily_pm2_5
FROM sensor_days
GROUP BY ALL

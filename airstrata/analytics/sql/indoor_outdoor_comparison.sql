-- uses: scored_windows
WITH levels AS (
    SELECT country_code, admin_area, city, window_no, location_type, avg(pm2_5_avg) AS pm2_5
    FROM scored_windows GROUP BY ALL
)
SELECT country_code, admin_area, city, count(*) AS paired_windows, avg(i.pm2_5) AS indoor_pm2_5,
    avg(o.pm2_5) AS outdoor_pm2_5, avg(i.pm2_5) / nullif(avg(o.pm2_5), 0) AS indoor_ratio
FROM levels i JOIN levels o USING (country_code, admin_area, city, window_no)
WHERE i.location_type = 1 AND o.location_type = 0
GROUP BY ALL

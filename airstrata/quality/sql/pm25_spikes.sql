-- uses: valid_rows
SELECT r.record_id, r.sensor_index, r.time_stamp, r.pm2_5, max(c.pm2_5) AS context_max, count(*) AS context_rows
FROM valid_rows r
JOIN valid_rows c
    ON c.sensor_index = r.sensor_index AND abs(epoch(c.time_stamp) - epoch(r.time_stamp)) BETWEEN 300 AND 1800
WHERE r.pm2_5 > 35
GROUP BY r.record_id, r.sensor_index, r.time_stamp, r.pm2_5
HAVING r.pm2_5 >= 4 * context_max AND min(c.time_stamp) < r.time_stamp AND max(c.time_stamp) > r.time_stamp

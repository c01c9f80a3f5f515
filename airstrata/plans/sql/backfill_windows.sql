-- uses: mart_after_load, checked_readings
SELECT *
FROM mart_after_load
WHERE window_start BETWEEN (SELECT min(window_start) FROM checked_readings)
    AND (SELECT max(window_start) FROM checked_readings)

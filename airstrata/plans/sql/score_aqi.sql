-- uses: aqi_by_tenths
WITH truncated AS (
    SELECT record_id, pm2_5,
        CASE WHEN pm2_5 BETWEEN 0 AND 501 THEN floor(pm2_5::VARCHAR::DECIMAL(30, 20) * 10)::BIGINT END AS tenths
    FROM raw_readings
)
SELECT record_id, pm2_5, coalesce(aqi, 0) AS aqi, aqi_category FROM truncated LEFT JOIN aqi_by_tenths USING (tenths)

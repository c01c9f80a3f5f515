SELECT range::INTEGER AS aqi,
    CASE
        WHEN range <= 50 THEN 'Good'
        WHEN range <= 100 THEN 'Moderate'
        WHEN range <= 150 THEN 'Unhealthy for Sensitive Groups'
        WHEN range <= 200 THEN 'Unhealthy'
        WHEN range <= 300 THEN 'Very Unhealthy'
        ELSE 'Hazardous'
    END AS aqi_category
FROM range(501)

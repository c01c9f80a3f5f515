-- uses: scored_windows
SELECT country_code, admin_area, city, count(*) AS mart_rows,
    CASE WHEN max(aqi) > min(aqi) AND max(humidity_avg) - min(humidity_avg) >= 1e-9
        THEN corr(aqi, humidity_avg) END AS humidity_corr,
    CASE WHEN max(aqi) > min(aqi) AND max(temperature_avg) - min(temperature_avg) >= 1e-9
        THEN corr(aqi, temperature_avg) END AS temperature_corr,
    CASE WHEN max(aqi) > min(aqi) AND max(pressure_avg) - min(pressure_avg) >= 1e-9
        THEN corr(aqi, pressure_avg) END AS pressure_corr
FROM scored_windows
GROUP BY ALL

-- uses: scored_windows
WITH days AS (
    SELECT country_code, admin_area, city, utc_date, sum(aqi)::DOUBLE / count(*) AS aqi_avg
    FROM scored_windows GROUP BY ALL
),
ranks AS (
    SELECT *, rank() OVER (PARTITION BY country_code, utc_date ORDER BY aqi_avg DESC)::INTEGER AS city_rank FROM days
)
SELECT d.*, p.city_rank AS previous_rank, p.city_rank - d.city_rank AS rank_change
FROM ranks d
LEFT JOIN ranks p
    ON (p.country_code, p.admin_area, p.city, p.utc_date) = (d.country_code, d.admin_area, d.city, d.utc_date - 1)

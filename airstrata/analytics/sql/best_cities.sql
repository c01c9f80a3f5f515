-- uses: city_means
SELECT row_number() OVER (ORDER BY aqi_avg, country_code, admin_area, city)::INTEGER AS city_rank, *
FROM city_means
QUALIFY city_rank <= 10

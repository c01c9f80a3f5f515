-- uses: network_overview, aqi_category_distribution, sensor_map, channel_divergence, humidity_aqi_correlation
-- uses: exceedances_by_city, worst_cities, best_cities, city_aqi_trend
SELECT 'overview' AS dashboard, 'network_overview' AS dataset, count(*) AS row_count FROM network_overview
UNION ALL SELECT 'overview', 'aqi_category_distribution', count(*) FROM aqi_category_distribution
UNION ALL SELECT 'overview', 'sensor_map', count(*) FROM sensor_map
UNION ALL SELECT 'sensors', 'channel_divergence', count(*) FROM channel_divergence
UNION ALL SELECT 'sensors', 'humidity_aqi_correlation', count(*) FROM humidity_aqi_correlation
UNION ALL SELECT 'sensors', 'exceedances_by_city', count(*) FROM exceedances_by_city
UNION ALL SELECT 'cities', 'worst_cities', count(*) FROM worst_cities
UNION ALL SELECT 'cities', 'best_cities', count(*) FROM best_cities
UNION ALL SELECT 'cities', 'city_aqi_trend', count(*) FROM city_aqi_trend

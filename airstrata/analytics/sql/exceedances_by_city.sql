-- uses: joined_records
SELECT country_code, admin_area, city, count_if(pm2_5 > 35)::BIGINT AS exceedances, count(*) AS measurements,
    avg((pm2_5 > 35)::INTEGER) AS exceedance_share
FROM joined_records
GROUP BY ALL
HAVING exceedances > 0

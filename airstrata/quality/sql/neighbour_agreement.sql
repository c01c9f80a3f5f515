-- uses: scored_windows, sensor_distances
WITH outdoor AS (SELECT sensor_index, window_no, aqi FROM scored_windows WHERE location_type = 0),
pairs AS (
    SELECT a, b, km, row_number() OVER (PARTITION BY a ORDER BY round(km * 1e6), b)::INTEGER AS neighbour_rank
    FROM sensor_distances
    WHERE a <> b AND km <= 25 AND a IN (SELECT sensor_index FROM outdoor) AND b IN (SELECT sensor_index FROM outdoor)
    QUALIFY neighbour_rank <= 3
)
SELECT a AS sensor_index, b AS neighbour_index, neighbour_rank, km AS distance_km,
    count(theirs.aqi) AS shared_windows, avg(abs(own.aqi - theirs.aqi)) AS aqi_gap_avg
FROM pairs
JOIN outdoor own ON own.sensor_index = a
LEFT JOIN outdoor theirs ON theirs.sensor_index = b AND theirs.window_no = own.window_no
GROUP BY a, b, neighbour_rank, km

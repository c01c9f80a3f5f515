-- uses: sensor_distances
WITH RECURSIVE links AS (SELECT a, b FROM sensor_distances WHERE km <= 0.1),
reached(sensor_index, other) AS (
    SELECT sensor_index, sensor_index FROM dds_locations
    UNION
    SELECT sensor_index, b FROM reached JOIN links ON a = other
)
SELECT sensor_index, min(other) AS site_id, count(*) AS site_size FROM reached GROUP BY ALL

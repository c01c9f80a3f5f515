-- uses: scored_windows
WITH RECURSIVE cell_windows AS (
    SELECT window_no, floor(latitude)::INTEGER AS y, floor(longitude)::INTEGER AS x,
        list(sensor_index) AS sensors, max(aqi) AS peak_aqi
    FROM scored_windows
    GROUP BY ALL
    HAVING avg(aqi) > 100
),
polluted AS (SELECT *, row_number() OVER (ORDER BY window_no, y, x) AS node FROM cell_windows),
touches AS (
    SELECT a.node AS a, b.node AS b
    FROM polluted a
    JOIN polluted b
        ON b.window_no BETWEEN a.window_no - 1 AND a.window_no + 1 AND abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1
),
reached(origin, node) AS (
    SELECT a, a FROM touches GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN touches ON a = node
),
events AS (SELECT node, min(origin) AS origin FROM reached GROUP BY node)
SELECT to_timestamp(min(window_no) * 1800) AS event_start, arg_min(y, node) AS origin_y, arg_min(x, node) AS origin_x,
    to_timestamp(max(window_no) * 1800 + 1800) AS event_end, count(*) AS cell_windows, count(DISTINCT (y, x)) AS cells,
    len(list_distinct(flatten(list(sensors)))) AS sensors, max(peak_aqi) AS peak_aqi
FROM polluted JOIN events USING (node)
GROUP BY origin

-- uses: checked_readings
WITH failures AS (
    SELECT utc_date, sensor_index, failed_fields, to_json(r) AS fields,
        unnest(string_split(failed_fields, ',')) AS field_name
    FROM checked_readings r
    WHERE NOT is_valid
),
days AS (SELECT utc_date, count(*) AS day_rows FROM checked_readings GROUP BY ALL)
SELECT utc_date, field_name, count(*) AS failed_rows,
    count(*) FILTER (json_type(fields, '/' || field_name) = 'NULL') AS null_rows,
    count(*) FILTER (failed_fields = field_name) AS sole_cause_rows,
    count(DISTINCT sensor_index) FILTER (sensor_index > 0) AS sensors, count(*) / max(day_rows) AS failed_share
FROM failures JOIN days USING (utc_date)
GROUP BY ALL

-- uses: valid_rows
SELECT * FROM dds_weather ANTI JOIN valid_rows USING (record_id)
UNION ALL
SELECT record_id, v.humidity, v.temperature, v.pressure, coalesce(w.load_ts, TIMESTAMPTZ '2026-07-04 00:00:00+00')
FROM valid_rows v LEFT JOIN dds_weather w USING (record_id)

-- uses: valid_rows
SELECT * FROM dds_particles ANTI JOIN valid_rows USING (record_id)
UNION ALL
SELECT record_id, v.pm1_0, v.pm2_5, v.pm2_5_a, v.pm2_5_b, v.pm2_5_alt, v.pm10_0,
    coalesce(p.load_ts, TIMESTAMPTZ '2026-07-04 00:00:00+00')
FROM valid_rows v LEFT JOIN dds_particles p USING (record_id)

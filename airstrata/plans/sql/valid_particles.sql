-- uses: valid_rows
SELECT record_id, pm1_0, pm2_5, pm2_5_a, pm2_5_b, pm2_5_alt, pm10_0 FROM valid_rows

-- uses: valid_rows
SELECT record_id, humidity, temperature, pressure FROM valid_rows

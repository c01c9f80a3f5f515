-- uses: valid_rows
SELECT * FROM valid_rows WHERE epoch_us(load_ts) - epoch_us(time_stamp) < 7200000000

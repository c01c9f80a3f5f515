-- uses: on_time_documents AS raw_readings, mart_of_raw_rows
SELECT * FROM mart_of_raw_rows

-- uses: numbered_documents AS raw_readings, insert_new_sensors AS dds_sensors, insert_new_locations AS dds_locations
-- uses: mart_of_raw_rows
SELECT * FROM mart_of_raw_rows

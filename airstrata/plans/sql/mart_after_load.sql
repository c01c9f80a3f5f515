-- uses: merged_records AS dds_records, upsert_weather AS dds_weather, upsert_particles AS dds_particles
-- uses: insert_new_sensors AS dds_sensors, insert_new_locations AS dds_locations, build_mart
SELECT * FROM build_mart

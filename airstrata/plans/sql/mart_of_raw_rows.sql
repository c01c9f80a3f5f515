-- uses: valid_records AS dds_records, valid_weather AS dds_weather, valid_particles AS dds_particles, build_mart
SELECT * FROM build_mart

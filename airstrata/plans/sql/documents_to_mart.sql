-- uses: no_sensors AS dds_sensors, no_locations AS dds_locations, mart_of_documents
SELECT * FROM mart_of_documents

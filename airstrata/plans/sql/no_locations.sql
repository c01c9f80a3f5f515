SELECT * FROM dds_locations WHERE false

SELECT * FROM dds_sensors WHERE false

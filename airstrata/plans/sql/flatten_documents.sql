-- uses: parsed_documents
SELECT
    doc_id,
    doc ->> '/api_version' AS api_version,
    to_timestamp(seconds) AS time_stamp,
    to_timestamp(data_seconds) AS data_time_stamp,
    TRY_CAST(doc ->> '/sensor/sensor_index' AS BIGINT) AS sensor_index,
    doc ->> '/sensor/name' AS name,
    TRY_CAST(doc ->> '/sensor/location_type' AS INTEGER) AS location_type,
    TRY_CAST(doc ->> '/sensor/latitude' AS DOUBLE) AS latitude,
    TRY_CAST(doc ->> '/sensor/longitude' AS DOUBLE) AS longitude,
    TRY_CAST(doc ->> '/sensor/channel_flags' AS INTEGER) AS channel_flags,
    TRY_CAST(doc ->> '/sensor/confidence' AS INTEGER) AS confidence,
    TRY_CAST(doc ->> '/sensor/humidity' AS INTEGER) AS humidity,
    TRY_CAST(doc ->> '/sensor/temperature' AS INTEGER) AS temperature,
    TRY_CAST(doc ->> '/sensor/pressure' AS DOUBLE) AS pressure,
    TRY_CAST(doc ->> '/sensor/pm1.0' AS DOUBLE) AS pm1_0,
    TRY_CAST(doc ->> '/sensor/pm2.5' AS DOUBLE) AS pm2_5,
    TRY_CAST(doc ->> '/sensor/pm2.5_a' AS DOUBLE) AS pm2_5_a,
    TRY_CAST(doc ->> '/sensor/pm2.5_b' AS DOUBLE) AS pm2_5_b,
    TRY_CAST(doc ->> '/sensor/pm2.5_alt' AS DOUBLE) AS pm2_5_alt,
    TRY_CAST(doc ->> '/sensor/pm10.0' AS DOUBLE) AS pm10_0
FROM parsed_documents
WHERE reason IS NULL

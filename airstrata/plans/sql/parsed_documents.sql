WITH parsed AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM sensor_docs),
stamped AS (
    SELECT *,
        CASE WHEN json_type(doc, '/time_stamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '/time_stamp' AS BIGINT) END AS seconds,
        CASE WHEN json_type(doc, '/data_time_stamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '/data_time_stamp' AS BIGINT) END AS data_seconds
    FROM parsed
)
SELECT *,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
        WHEN json_type(doc, '/sensor') IS DISTINCT FROM 'OBJECT' THEN 'bad_sensor'
        WHEN (seconds BETWEEN 0 AND 253402300799) IS NOT TRUE THEN 'bad_time_stamp'
        WHEN (data_seconds BETWEEN 0 AND 253402300799) IS NOT TRUE THEN 'bad_data_time_stamp'
    END AS reason
FROM stamped

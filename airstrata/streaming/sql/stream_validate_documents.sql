-- uses: numbered_documents AS raw_readings, checked_readings, quarantine_documents
SELECT doc_id, if(is_valid, 'valid', 'rejected') AS route, nullif(failed_fields, '') AS detail, sensor_index, time_stamp
FROM checked_readings
UNION ALL
SELECT doc_id, 'malformed', reason, NULL, NULL FROM quarantine_documents

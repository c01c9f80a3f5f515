-- uses: flatten_documents
SELECT payload, doc_id, sensor_index, time_stamp
FROM flatten_documents JOIN sensor_docs USING (doc_id)
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY fetched_at, doc_id) = 1

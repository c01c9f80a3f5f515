-- uses: flatten_documents
SELECT *,
    4000000000000000000 + row_number() OVER (ORDER BY time_stamp, doc_id) AS record_id,
    TIMESTAMPTZ '2026-07-04 00:00:00+00' AS load_ts
FROM flatten_documents

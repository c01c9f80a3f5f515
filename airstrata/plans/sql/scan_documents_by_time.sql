-- uses: parsed_documents
SELECT doc_id, to_timestamp(seconds) AS time_stamp, payload
FROM parsed_documents
WHERE seconds >= epoch(TIMESTAMP '2026-07-02 20:00') AND seconds < epoch(TIMESTAMP '2026-07-03 00:30')

-- uses: parsed_documents, stream_validate_documents
SELECT to_timestamp(floor(if(seconds BETWEEN 0 AND 253402300799, seconds, epoch(fetched_at)) / 1800) * 1800)
    AS window_start,
    count(*) AS documents, count(*) FILTER (route = 'malformed') AS malformed,
    count(*) FILTER (route = 'rejected') AS rejected, count(*) FILTER (route = 'valid') AS valid,
    avg((route = 'valid')::INTEGER) AS valid_share
FROM parsed_documents JOIN stream_validate_documents USING (doc_id)
GROUP BY ALL

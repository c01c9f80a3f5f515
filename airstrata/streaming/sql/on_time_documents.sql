-- uses: numbered_documents
SELECT numbered_documents.*
FROM numbered_documents JOIN sensor_docs USING (doc_id)
WHERE epoch(fetched_at) < floor(epoch(time_stamp) / 1800) * 1800 + 1800

-- uses: parsed_documents
SELECT doc_id, fetched_at, reason, payload FROM parsed_documents WHERE reason IS NOT NULL

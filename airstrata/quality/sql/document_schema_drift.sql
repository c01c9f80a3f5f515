-- uses: parsed_documents
WITH objects AS (
    SELECT if(json_type(doc, '/api_version') = 'VARCHAR', doc ->> '/api_version', '') AS api_version, doc_id,
        fetched_at,
        unnest(['top', 'sensor']) AS key_level, unnest([doc, doc -> '/sensor']) AS content
    FROM parsed_documents
    WHERE json_type(doc) = 'OBJECT'
),
entries AS (
    SELECT api_version, doc_id, fetched_at, key_level, entry.key AS key_name, arg_max(entry.type, entry.id) AS kind
    FROM objects, json_each(content) entry
    WHERE json_type(content) = 'OBJECT'
    GROUP BY ALL
)
SELECT api_version, key_level, key_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END
        AS json_type,
    count(*) AS document_count, min(fetched_at) AS first_fetched_at
FROM entries
GROUP BY ALL

-- uses: numbered_documents
SELECT * FROM raw_readings UNION ALL BY NAME SELECT * FROM numbered_documents

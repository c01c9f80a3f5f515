-- uses: numbered_documents
SELECT *
FROM (SELECT * FROM raw_readings UNION ALL BY NAME SELECT * FROM numbered_documents)
WHERE time_stamp >= TIMESTAMPTZ '2026-07-02 20:00:00+00' AND time_stamp < TIMESTAMPTZ '2026-07-02 20:30:00+00'

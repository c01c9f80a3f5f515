-- uses: polled_documents AS sensor_docs, mart_of_documents
SELECT * FROM mart_of_documents

-- uses: flatten_documents
WITH delays AS (
    SELECT sensor_index, floor(epoch(time_stamp) / 1800) * 1800 AS window_second,
        epoch(fetched_at) >= window_second + 1800 AS is_late, floor(epoch(fetched_at)) - epoch(time_stamp) AS delay
    FROM flatten_documents JOIN sensor_docs USING (doc_id)
)
SELECT to_timestamp(window_second) AS window_start, count(*) AS document_count, count_if(is_late)::BIGINT AS late_count,
    count(DISTINCT sensor_index) FILTER (is_late) AS late_sensors, max(delay)::BIGINT AS max_delay_seconds
FROM delays
GROUP BY ALL

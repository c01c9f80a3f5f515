SELECT *,
    CASE
        WHEN error_kind = 'connect_failed' THEN 'connection'
        WHEN error_kind = 'timed_out' THEN 'timeout'
        WHEN error_kind IS NOT NULL THEN 'request_error'
        WHEN status = 400 THEN 'bad_request'
        WHEN status = 403 THEN 'forbidden'
        WHEN status = 404 THEN 'not_found'
        WHEN status = 429 THEN 'rate_limited'
        WHEN status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN status BETWEEN 200 AND 399 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN NULL
        ELSE 'request_error'
    END AS failure_class
FROM api_responses

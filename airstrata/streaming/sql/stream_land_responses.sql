-- uses: classified_requests
WITH counted AS (
    SELECT *, count(failure_class) OVER (PARTITION BY polled_at, failure_class) AS alike FROM classified_requests
)
SELECT polled_at, count(*) AS requests, count(*) - count(failure_class) AS landed, count(failure_class) AS failed,
    failed > requests / 2 AS alert, first(failure_class ORDER BY alike DESC, failure_class) AS top_failure
FROM counted
GROUP BY polled_at

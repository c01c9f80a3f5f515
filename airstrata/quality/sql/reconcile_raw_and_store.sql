-- uses: raw_outcomes
SELECT window_start, outcome, count(*) AS row_count FROM raw_outcomes GROUP BY ALL

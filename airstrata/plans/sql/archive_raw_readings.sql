-- uses: raw_outcomes
SELECT * EXCLUDE (failed_fields, is_valid, window_start, utc_date, outcome),
    if(time_stamp < TIMESTAMPTZ '2026-07-01 06:00:00+00' AND outcome IN ('matches', 'rejected'), 'archive', 'live') AS tier
FROM raw_outcomes

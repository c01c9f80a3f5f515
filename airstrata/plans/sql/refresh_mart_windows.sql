-- uses: build_mart, scored_windows
SELECT build_mart.*,
    CASE
        WHEN last_load < TIMESTAMPTZ '2026-07-01 04:30:00+00' THEN 'kept'
        WHEN first_load < TIMESTAMPTZ '2026-07-01 04:30:00+00' THEN 'replaced'
        ELSE 'added'
    END AS refresh_action
FROM build_mart JOIN scored_windows USING (sensor_index, window_start)

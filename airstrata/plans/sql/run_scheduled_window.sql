-- uses: scheduled_raw_rows AS raw_readings, mart_after_load
SELECT * FROM mart_after_load WHERE window_start = TIMESTAMPTZ '2026-07-02 20:00:00+00'

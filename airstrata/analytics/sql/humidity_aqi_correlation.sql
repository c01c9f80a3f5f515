-- uses: scored_windows
SELECT count(*) AS pair_count, nullif(corr(humidity_avg, aqi), 'nan'::DOUBLE) AS correlation FROM scored_windows

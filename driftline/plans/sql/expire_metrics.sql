-- Metric rows kept by a 7-day retention as of the newest window end.
SELECT * FROM metric_log
WHERE window_start >= (SELECT max(window_end) FROM metric_log) - INTERVAL 168 HOUR

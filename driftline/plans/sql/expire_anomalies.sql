-- Anomaly rows kept by a 7-day retention as of the newest event time.
SELECT * FROM anomaly_log
WHERE event_time >= (SELECT max(event_time) FROM anomaly_log) - INTERVAL 168 HOUR

-- The 200 newest stored anomalies of the 15 minutes before the newest flagged event.
SELECT event_time, user_id, amount, z_score, window_mean, window_stddev, location, device_id
FROM anomaly_log
WHERE event_time >= (SELECT max(event_time) FROM anomaly_log) - INTERVAL 15 MINUTE
ORDER BY event_time DESC, user_id NULLS FIRST, amount NULLS FIRST, z_score NULLS FIRST,
         window_mean NULLS FIRST, window_stddev NULLS FIRST, location NULLS FIRST, device_id NULLS FIRST
LIMIT 200

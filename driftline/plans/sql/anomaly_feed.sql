-- Every stored anomaly of the 15 minutes before the newest flagged event, without the deviation.
SELECT event_time, user_id, amount, z_score, window_mean, location, device_id
FROM anomaly_log
WHERE event_time >= (SELECT max(event_time) FROM anomaly_log) - INTERVAL 15 MINUTE
ORDER BY event_time DESC, user_id, amount

-- Each distinct anomaly row of each batch once, insert time dropped.
SELECT DISTINCT event_time, user_id, amount, z_score, window_mean, window_stddev, location, device_id, batch_id
FROM anomaly_log

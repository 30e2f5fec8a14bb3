-- One row per flagged event (user_id, event_time, amount): the first inserted row and the flag count.
SELECT event_time, user_id, amount, z_score, window_mean, window_stddev, location, device_id, batch_id,
       inserted_at AS first_inserted_at, flags
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, event_time, amount
                              ORDER BY inserted_at, batch_id, abs(z_score) DESC, window_mean) AS rn,
           count(*) OVER (PARTITION BY user_id, event_time, amount) AS flags
    FROM anomaly_log)
WHERE rn = 1

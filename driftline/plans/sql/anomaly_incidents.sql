-- Runs of a user's flagged events, each at most 5 minutes after the one before.
WITH flagged AS (
SELECT event_time, user_id, amount, z_score, window_mean, window_stddev, location, device_id, batch_id,
       inserted_at AS first_inserted_at, flags
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, event_time, amount
                              ORDER BY inserted_at, batch_id, abs(z_score) DESC, window_mean) AS rn,
           count(*) OVER (PARTITION BY user_id, event_time, amount) AS flags
    FROM anomaly_log)
WHERE rn = 1
), steps AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE, false) AS apart
    FROM flagged WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), runs AS (
    SELECT *, sum(apart::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS incident FROM steps
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS anomalies,
       sum(amount) AS total_amount,
       CASE WHEN max(z_score) >= -min(z_score) THEN max(z_score) ELSE min(z_score) END AS peak_z,
       count(DISTINCT location) AS locations, count(DISTINCT device_id) AS devices
FROM runs GROUP BY user_id, incident

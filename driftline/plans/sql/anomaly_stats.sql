-- Headline figures of the stored anomalies in the hour before the newest flagged event.
SELECT count(*) AS total_anomalies,
       count(DISTINCT user_id) AS distinct_users,
       avg(z_score) AS avg_z_score,
       max(z_score) AS max_z_score,
       avg(abs(z_score)) AS avg_abs_z_score,
       max(abs(z_score)) AS max_abs_z_score
FROM anomaly_log
WHERE event_time >= (SELECT max(event_time) FROM anomaly_log) - INTERVAL 60 MINUTE

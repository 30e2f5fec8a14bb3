-- Rows of both logs within seven days of the end of 10 March 2025, each batch's rows once.
WITH metrics AS (
  SELECT window_start, user_id, batch_id,
         first(mean_amount ORDER BY inserted_at, window_end, event_count, mean_amount, stddev_amount NULLS FIRST, max_amount NULLS FIRST) AS mean_amount
  FROM metric_log
  GROUP BY batch_id, user_id, window_start
),
anomalies AS (
  SELECT DISTINCT event_time, user_id, amount, z_score, window_mean, window_stddev, location, device_id, batch_id
  FROM anomaly_log
)
SELECT 'window_metrics' AS table_name, window_start AS time, user_id, batch_id, mean_amount AS value
FROM metrics WHERE window_start >= TIMESTAMPTZ '2025-03-04 00:00:00+00'
UNION ALL
SELECT 'anomalies', event_time, user_id, batch_id, amount
FROM anomalies WHERE event_time >= TIMESTAMPTZ '2025-03-04 00:00:00+00'

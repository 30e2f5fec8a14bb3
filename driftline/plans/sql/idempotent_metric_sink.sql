-- One row per (batch_id, user_id, window_start), from the earliest-inserted delivery.
SELECT window_start, window_end, user_id, CAST(event_count AS BIGINT) AS event_count,
       mean_amount, stddev_amount, max_amount, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, user_id, window_start ORDER BY inserted_at) AS rn
      FROM metric_log)
WHERE rn = 1

-- Newest current windows of the 15 minutes before the metric log's newest window end, capped at 500.
WITH resolved AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, window_start
                                     ORDER BY batch_id DESC, inserted_at DESC,
                                              event_count ASC NULLS FIRST, mean_amount ASC NULLS FIRST,
                                              stddev_amount ASC NULLS FIRST, max_amount ASC NULLS FIRST) AS rn
        FROM metric_log) WHERE rn = 1
)
SELECT window_start, window_end, user_id, CAST(event_count AS BIGINT) AS event_count,
       mean_amount, stddev_amount, max_amount
FROM resolved
WHERE window_start >= (SELECT max(window_end) FROM metric_log) - INTERVAL 15 MINUTE
ORDER BY window_start DESC, user_id
LIMIT 500

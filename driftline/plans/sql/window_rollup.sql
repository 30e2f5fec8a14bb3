-- Current windows of the 15 minutes before the newest window end, rolled up per window start.
WITH resolved AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, window_start
                                     ORDER BY batch_id DESC, inserted_at DESC,
                                              event_count ASC NULLS FIRST, mean_amount ASC NULLS FIRST,
                                              stddev_amount ASC NULLS FIRST, max_amount ASC NULLS FIRST) AS rn
        FROM metric_log) WHERE rn = 1
)
SELECT window_start,
       avg(mean_amount) AS mean_amount,
       CAST(sum(event_count) AS BIGINT) AS event_count,
       sum(event_count * mean_amount) / sum(event_count) AS weighted_mean_amount
FROM resolved
WHERE window_start >= (SELECT max(window_end) FROM metric_log) - INTERVAL 15 MINUTE
GROUP BY window_start
ORDER BY window_start

-- The merged current-value table: the current revision of each (user_id, window_start).
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, window_start
                              ORDER BY batch_id DESC, inserted_at DESC,
                                       event_count ASC NULLS FIRST, mean_amount ASC NULLS FIRST,
                                       stddev_amount ASC NULLS FIRST, max_amount ASC NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY user_id, window_start) AS revisions
    FROM metric_log
)
SELECT window_start, window_end, user_id, CAST(event_count AS BIGINT) AS event_count,
       mean_amount, stddev_amount, max_amount, batch_id
FROM ranked WHERE rn = 1

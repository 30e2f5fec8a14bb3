-- Each user's current revision of the window with the greatest window_end.
WITH resolved AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, window_start
                              ORDER BY batch_id DESC, inserted_at DESC,
                                       event_count ASC NULLS FIRST, mean_amount ASC NULLS FIRST,
                                       stddev_amount ASC NULLS FIRST, max_amount ASC NULLS FIRST) AS rn
    FROM metric_log
), newest AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY window_end DESC, window_start DESC) AS un
    FROM resolved WHERE rn = 1
)
SELECT user_id, window_start, window_end, CAST(event_count AS BIGINT) AS event_count,
       mean_amount, stddev_amount, batch_id
FROM newest WHERE un = 1

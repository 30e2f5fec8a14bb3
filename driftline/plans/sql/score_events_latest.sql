-- Usable events flagged against their user's newest stored baseline, whatever their time.
WITH resolved AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, window_start
                              ORDER BY batch_id DESC, inserted_at DESC,
                                       event_count ASC NULLS FIRST, mean_amount ASC NULLS FIRST,
                                       stddev_amount ASC NULLS FIRST, max_amount ASC NULLS FIRST) AS rn
    FROM metric_log
), baseline AS (
    SELECT user_id, mean_amount AS m, stddev_amount AS s FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY window_end DESC, window_start DESC) AS un
        FROM resolved WHERE rn = 1) WHERE un = 1
), scored AS (
    SELECT e.*, b.m AS window_mean, b.s AS window_stddev,
           CASE WHEN b.s > 0 THEN (e.amount - b.m) / b.s ELSE 0.0 END AS z_score
    FROM tx_events e JOIN baseline b ON b.user_id = e.user_id
    WHERE e.event_time IS NOT NULL AND e.amount IS NOT NULL AND NOT isnan(e.amount)
)
SELECT event_id, event_time, user_id, amount, z_score, window_mean, window_stddev, location, device_id
FROM scored WHERE abs(z_score) > 3.0

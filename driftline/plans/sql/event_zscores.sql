-- Every usable event with a value, scored against its current 5-minute window.
WITH usable AS (
    SELECT * FROM tx_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND (amount IS NULL OR NOT isnan(amount))
), windows AS (
    SELECT user_id, ws, avg(amount) AS m, stddev_samp(amount) AS s, count(*) AS n
    FROM (SELECT user_id, amount, (epoch_us(event_time) // 10000000 - k.range) * 10000000 AS ws
          FROM usable CROSS JOIN range(30) AS k)
    GROUP BY user_id, ws
), scored AS (
    SELECT e.*, w.m AS window_mean, w.s AS window_stddev, w.n AS window_count,
           CASE WHEN w.s > 0 THEN (e.amount - w.m) / w.s ELSE 0.0 END AS z_score
    FROM usable e
    JOIN windows w ON w.user_id = e.user_id AND w.ws = (epoch_us(e.event_time) // 10000000 - 29) * 10000000
    WHERE e.amount IS NOT NULL
)
SELECT event_id, event_time, user_id, amount, z_score, window_mean, window_stddev, window_count,
       abs(z_score) > 3.0 AS flagged
FROM scored

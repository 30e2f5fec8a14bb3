-- Per-user 7-day windows starting every UTC midnight: each usable event joins 7 windows.
WITH usable AS (
    SELECT user_id, event_time, amount FROM tx_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND (amount IS NULL OR NOT isnan(amount))
), expanded AS (
    SELECT user_id, amount, (epoch_us(event_time) // 86400000000 - k.range) * 86400000000 AS ws
    FROM usable CROSS JOIN range(7) AS k
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 604800000000) AS window_end,
       user_id,
       count(*) AS event_count,
       avg(amount) AS mean_amount,
       stddev_samp(amount) AS stddev_amount,
       max(amount) AS max_amount
FROM expanded
GROUP BY user_id, ws

-- Planted-outlier labels next to the current-window scores of every scorable row.
WITH v AS (
    SELECT user_id, CAST(round(amount * 100) AS BIGINT) AS c FROM tx_events
    WHERE user_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
), med AS (
    SELECT user_id, c AS mc FROM (
        SELECT user_id, c, row_number() OVER (PARTITION BY user_id ORDER BY c) AS rn,
               count(*) OVER (PARTITION BY user_id) AS n FROM v) WHERE rn = (n + 1) // 2
), labelled AS (
    SELECT e.event_id, e.user_id, e.event_time,
           CASE WHEN e.event_id % 100 = 7 AND m.mc IS NOT NULL
                THEN CAST(m.mc * (40 + e.event_id % 81) AS DOUBLE) / 100 ELSE e.amount END AS amount,
           e.event_id % 100 = 7 AS injected_anomaly
    FROM tx_events e LEFT JOIN med m ON m.user_id = e.user_id
), usable AS (
    SELECT * FROM labelled
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND (amount IS NULL OR NOT isnan(amount))
), windows AS (
    SELECT user_id, ws, avg(amount) AS m, stddev_samp(amount) AS s
    FROM (SELECT user_id, amount, (epoch_us(event_time) // 10000000 - k.range) * 10000000 AS ws
          FROM usable CROSS JOIN range(30) AS k)
    GROUP BY user_id, ws
), scored AS (
    SELECT e.*, CASE WHEN w.s > 0 THEN (e.amount - w.m) / w.s ELSE 0.0 END AS z_score
    FROM usable e
    JOIN windows w ON w.user_id = e.user_id AND w.ws = (epoch_us(e.event_time) // 10000000 - 29) * 10000000
    WHERE e.amount IS NOT NULL
)
SELECT event_id, user_id, event_time, amount, injected_anomaly AS injected, z_score, abs(z_score) > 3.0 AS flagged
FROM scored

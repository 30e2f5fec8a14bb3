-- Precision and recall against the landed events' own labels at thresholds 2.0, 2.5, 3.0 and 3.5.
WITH labelled AS (
    SELECT event_id, user_id, event_time, amount, injected_anomaly FROM tx_events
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
), rows AS (
    SELECT injected_anomaly AS injected, z_score FROM scored
    UNION ALL
    SELECT injected_anomaly, NULL FROM labelled
    WHERE NOT coalesce(user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount), false)
), grid AS (
    SELECT unnest(CAST([2.0, 2.5, 3.0, 3.5] AS DOUBLE[])) AS threshold
), counts AS (
    SELECT g.threshold,
           count(*) FILTER (WHERE r.injected AND abs(r.z_score) > g.threshold) AS tp,
           count(*) FILTER (WHERE NOT r.injected AND abs(r.z_score) > g.threshold) AS fp,
           count(*) FILTER (WHERE r.injected AND NOT coalesce(abs(r.z_score) > g.threshold, false)) AS fn
    FROM grid g LEFT JOIN (SELECT * FROM rows WHERE injected IS NOT NULL) r ON true
    GROUP BY g.threshold
)
SELECT threshold, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall
FROM counts

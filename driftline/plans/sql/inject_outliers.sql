-- Landed events with planted outliers at event ids ending in 07 (40..120 x the user's median).
WITH v AS (
    SELECT user_id, CAST(round(amount * 100) AS BIGINT) AS c FROM tx_events
    WHERE user_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
), med AS (
    SELECT user_id, c AS mc FROM (
        SELECT user_id, c, row_number() OVER (PARTITION BY user_id ORDER BY c) AS rn,
               count(*) OVER (PARTITION BY user_id) AS n FROM v) WHERE rn = (n + 1) // 2
)
SELECT e.event_id, e.user_id, e.event_time,
       CASE WHEN e.event_id % 100 = 7 AND m.mc IS NOT NULL
            THEN CAST(m.mc * (40 + e.event_id % 81) AS DOUBLE) / 100 ELSE e.amount END AS amount,
       CASE WHEN e.event_id % 100 = 7 AND m.mc IS NOT NULL
            THEN ['NYC', 'SF', 'LON', 'SGP', 'BLR', 'SYD', 'TOR', 'BER'][((e.event_id // 100) % 8) + 1]
            ELSE e.location END AS location,
       e.device_id,
       e.event_id % 100 = 7 AS injected_anomaly,
       e.received_at
FROM tx_events e LEFT JOIN med m ON m.user_id = e.user_id

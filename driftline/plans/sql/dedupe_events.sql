-- One row per event id: the earliest received copy, ties by the smallest remaining columns.
SELECT event_id, user_id, event_time, amount, location, device_id, injected_anomaly, received_at, copies
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY event_id
                              ORDER BY received_at, user_id NULLS FIRST, event_time NULLS FIRST,
                                       amount NULLS FIRST, location NULLS FIRST, device_id NULLS FIRST,
                                       injected_anomaly NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY event_id) AS copies
    FROM tx_events)
WHERE rn = 1

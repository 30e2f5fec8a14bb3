-- The anomaly log with the UTC date of each event (the partition column).
SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM anomaly_log

-- Mean line of the window rollup and anomaly points, 15 minutes before the newest stored time.
WITH clock AS (
    SELECT greatest((SELECT max(window_end) FROM metric_log), (SELECT max(event_time) FROM anomaly_log))
           - INTERVAL 15 MINUTE AS cutoff
), resolved AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, window_start
                                     ORDER BY batch_id DESC, inserted_at DESC,
                                              event_count ASC NULLS FIRST, mean_amount ASC NULLS FIRST,
                                              stddev_amount ASC NULLS FIRST, max_amount ASC NULLS FIRST) AS rn
        FROM metric_log) WHERE rn = 1
)
SELECT 'mean_amount' AS series, window_start AS time, avg(mean_amount) AS value
FROM resolved WHERE window_start >= (SELECT cutoff FROM clock)
GROUP BY window_start
UNION ALL
SELECT 'anomaly' AS series, event_time AS time, amount AS value
FROM anomaly_log WHERE event_time >= (SELECT cutoff FROM clock)

-- The compacted metrics table holds the metric log unchanged, plus the UTC window date.
SELECT *, CAST(timezone('UTC', window_start) AS DATE) AS metric_date FROM metric_log

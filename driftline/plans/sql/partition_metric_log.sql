-- The metric log with the UTC date of each window start (the partition column).
SELECT *, CAST(timezone('UTC', window_start) AS DATE) AS metric_date FROM metric_log

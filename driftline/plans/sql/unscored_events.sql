-- Usable events whose user has no row at all in the metric log.
SELECT e.* FROM tx_events e
WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL AND (e.amount IS NULL OR NOT isnan(e.amount))
  AND NOT EXISTS (SELECT 1 FROM metric_log m WHERE m.user_id = e.user_id)

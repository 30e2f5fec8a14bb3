-- Every stored row of each user's newest window (revisions and replays included).
SELECT m.user_id, m.mean_amount, m.stddev_amount
FROM metric_log m
JOIN (SELECT user_id, max(window_end) AS window_end FROM metric_log GROUP BY user_id) n
  ON m.user_id = n.user_id AND m.window_end = n.window_end

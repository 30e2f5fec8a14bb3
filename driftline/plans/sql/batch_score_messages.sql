-- Decoded topic events flagged against their user's 5 minutes before their 10-second pane.
WITH m AS (
    SELECT msg_offset, try(decode(msg_value)) AS txt FROM tx_messages
), j AS (
    SELECT *, CASE WHEN txt IS NULL OR trim(txt) = '' OR NOT json_valid(txt) THEN false
                    ELSE json_type(txt) = 'OBJECT' END AS is_obj
    FROM m
), f AS (
    SELECT *,
           CASE WHEN is_obj THEN json_type(txt, '$.user_id') END AS ut,
           CASE WHEN is_obj THEN json_type(txt, '$.timestamp') END AS tt,
           CASE WHEN is_obj THEN json_type(txt, '$.amount') END AS amount_type,
           CASE WHEN is_obj THEN json_extract_string(txt, '$.timestamp') END AS ts_text
    FROM j
), c AS (
    SELECT *,
           try_strptime(replace(ts_text, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) AS ts,
           CASE WHEN is_obj AND amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(txt, '$.amount') AS DOUBLE) END AS amt
    FROM f
), ev AS (
    SELECT msg_offset, json_extract_string(txt, '$.user_id') AS user_id, ts AS event_time, amt AS amount,
           json_extract_string(txt, '$.location') AS location, json_extract_string(txt, '$.device_id') AS device_id
    FROM c
    WHERE is_obj AND ut IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND tt = 'VARCHAR'
      AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
      AND ts IS NOT NULL AND amt IS NOT NULL AND isfinite(amt)
), windows AS (
    SELECT user_id, ws, avg(amount) AS m, stddev_samp(amount) AS s
    FROM (SELECT user_id, amount, (epoch_us(event_time) // 10000000 - k.range) * 10000000 AS ws
          FROM ev CROSS JOIN range(30) AS k)
    GROUP BY user_id, ws
), scored AS (
    SELECT e.*, w.m AS window_mean, w.s AS window_stddev,
           CASE WHEN w.s > 0 THEN (e.amount - w.m) / w.s ELSE 0.0 END AS z_score
    FROM ev e
    JOIN windows w ON w.user_id = e.user_id AND w.ws = (epoch_us(e.event_time) // 10000000 - 30) * 10000000
)
SELECT msg_offset, event_time, user_id, amount, z_score, window_mean, window_stddev, location, device_id
FROM scored WHERE abs(z_score) > 3.0

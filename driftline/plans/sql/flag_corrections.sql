-- Topic events flagged against what their window held on arrival, holds now, or both.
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
), stats AS (
    SELECT e.msg_offset, e.event_time, e.user_id, e.amount,
           count(*) FILTER (p.msg_offset < e.msg_offset) AS live_n,
           avg(p.amount) FILTER (p.msg_offset < e.msg_offset) AS live_mean,
           stddev_samp(p.amount) FILTER (p.msg_offset < e.msg_offset) AS live_sd,
           avg(p.amount) AS mean, stddev_samp(p.amount) AS sd
    FROM ev e JOIN ev p ON p.user_id = e.user_id
     AND epoch_us(p.event_time) // 10000000 BETWEEN epoch_us(e.event_time) // 10000000 - 30
                                                AND epoch_us(e.event_time) // 10000000 - 1
    GROUP BY ALL
), z AS (
    SELECT *, CASE WHEN live_n = 0 THEN NULL WHEN live_sd > 0 THEN (amount - live_mean) / live_sd ELSE 0.0 END AS live_z,
           CASE WHEN sd > 0 THEN (amount - mean) / sd ELSE 0.0 END AS settled_z
    FROM stats
)
SELECT msg_offset, event_time, user_id, amount, live_z, settled_z,
       CASE WHEN abs(settled_z) > 3.0 AND abs(live_z) > 3.0 THEN 'kept'
            WHEN abs(settled_z) > 3.0 THEN 'added' ELSE 'withdrawn' END AS change
FROM z WHERE abs(settled_z) > 3.0 OR coalesce(abs(live_z) > 3.0, false)

-- Topic events more than three deviations from their user's mean log amount in the landed events.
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
), first_copies AS (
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
), profiles AS (
    SELECT user_id, avg(ln(amount)) AS mu, stddev_samp(ln(amount)) AS sigma, count(*) AS history_count
    FROM first_copies
    WHERE user_id IS NOT NULL AND isfinite(amount) AND amount > 0
    GROUP BY user_id HAVING min(amount) < max(amount)
)
SELECT msg_offset, event_time, user_id, amount, (ln(amount) - mu) / sigma AS log_z,
       exp(mu) AS typical_amount, history_count
FROM (SELECT * FROM ev WHERE amount > 0) JOIN profiles USING (user_id)
WHERE abs((ln(amount) - mu) / sigma) > 3.0

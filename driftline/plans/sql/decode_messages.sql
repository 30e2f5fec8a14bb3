-- Topic records that pass validation, decoded into typed events (one row per record).
WITH m AS (
    SELECT msg_offset, msg_partition, try(decode(msg_value)) AS txt FROM tx_messages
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
), v AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'not_json'
                WHEN ut IS NULL OR ut NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'no_user'
                WHEN tt IS DISTINCT FROM 'VARCHAR'
                     OR NOT regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                     OR ts IS NULL THEN 'bad_timestamp'
                WHEN amt IS NULL OR NOT isfinite(amt) THEN 'bad_amount'
           END AS reason
    FROM c
)
SELECT msg_offset,
       json_extract_string(txt, '$.user_id') AS user_id,
       ts AS event_time,
       amt AS amount,
       json_extract_string(txt, '$.location') AS location,
       json_extract_string(txt, '$.device_id') AS device_id,
       CASE WHEN json_type(txt, '$.injected_anomaly') = 'BOOLEAN'
            THEN CAST(json_extract(txt, '$.injected_anomaly') AS BOOLEAN) END AS injected_anomaly
FROM v WHERE reason IS NULL

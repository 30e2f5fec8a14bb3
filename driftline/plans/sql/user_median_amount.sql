-- Each user's lower median amount (position ceil(n / 2)), in cents and back.
WITH v AS (
    SELECT user_id, CAST(round(amount * 100) AS BIGINT) AS c FROM tx_events
    WHERE user_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
), r AS (
    SELECT user_id, c, row_number() OVER (PARTITION BY user_id ORDER BY c) AS rn,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM v
)
SELECT user_id, n AS n_amounts, CAST(c AS DOUBLE) / 100 AS median_amount FROM r WHERE rn = (n + 1) // 2

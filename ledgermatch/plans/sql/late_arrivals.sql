-- uses: distinct_lines
WITH lagged AS (
    SELECT side, account_key,
           CAST(CAST(timezone('UTC', loaded_at) AS DATE) - value_date AS INTEGER) AS lag_days
    FROM distinct_lines WHERE value_date IS NOT NULL
)
SELECT side, account_key, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE lag_days > 3) AS BIGINT) AS late_count,
       CAST(count(*) FILTER (WHERE lag_days < 0) AS BIGINT) AS early_count,
       max(lag_days) AS max_lag_days
FROM lagged GROUP BY side, account_key

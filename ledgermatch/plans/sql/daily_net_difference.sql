-- uses: distinct_lines
WITH keys AS (
    SELECT DISTINCT 'NOSTRO_GL' AS side, sierra_account_numbers AS k, account_number
    FROM account_map WHERE sierra_account_numbers IS NOT NULL
    UNION
    SELECT DISTINCT 'NOSTRO_SWIFT', account_number, account_number
    FROM account_map WHERE account_number IS NOT NULL
),
owned AS (
    SELECT k.account_number, d.value_date, d.side, d.amount
    FROM distinct_lines d JOIN keys k ON k.side = d.side AND k.k = d.account_key
    WHERE d.value_date IS NOT NULL AND d.amount IS NOT NULL
)
SELECT account_number, value_date,
       CAST(coalesce(sum(amount) FILTER (WHERE side = 'NOSTRO_GL'), 0) AS DECIMAL(38,4)) AS gl_net,
       CAST(coalesce(sum(amount) FILTER (WHERE side = 'NOSTRO_SWIFT'), 0) AS DECIMAL(38,4)) AS swift_net,
       CAST(coalesce(sum(amount) FILTER (WHERE side = 'NOSTRO_GL'), 0)
            - coalesce(sum(amount) FILTER (WHERE side = 'NOSTRO_SWIFT'), 0) AS DECIMAL(38,4)) AS difference,
       CAST(count(*) FILTER (WHERE side = 'NOSTRO_GL') AS BIGINT) AS gl_lines,
       CAST(count(*) FILTER (WHERE side = 'NOSTRO_SWIFT') AS BIGINT) AS swift_lines
FROM owned GROUP BY account_number, value_date

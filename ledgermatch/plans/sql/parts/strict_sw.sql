-- Statement rows for the strict matcher: first mapping row per account number, readable amounts.
SELECT s.*, m.account_name, m.account_currency, m.account_number, m.swift_code, m.country,
       CASE WHEN CAST(TRY_CAST(trim(s.amount) AS DOUBLE) AS DECIMAL(22,4)) < 0 THEN 'Dr'
            WHEN CAST(TRY_CAST(trim(s.amount) AS DOUBLE) AS DECIMAL(22,4)) > 0 THEN 'Cr' END AS dr_cr,
       abs(CAST(TRY_CAST(trim(s.amount) AS DOUBLE) AS DECIMAL(22,4))) AS dc_amount
FROM swift_lines s
LEFT JOIN (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_number
            ORDER BY account_number NULLS LAST, account_currency NULLS LAST, account_name NULLS LAST,
                     swift_code NULLS LAST, country NULLS LAST) AS rn
        FROM account_map WHERE account_number IS NOT NULL) t
    WHERE rn = 1
) m ON s.nostro_account = m.account_number
WHERE s.amount IS NULL
   OR regexp_full_match(trim(s.amount), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')

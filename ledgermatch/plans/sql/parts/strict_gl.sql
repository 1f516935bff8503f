-- Ledger rows for the strict matcher: first mapping row per entity id, readable amounts.
SELECT g.*, m.account_name, m.account_currency, m.account_number, m.swift_code, m.country,
       CASE WHEN CAST(TRY_CAST(trim(g.cash_amt) AS DOUBLE) AS DECIMAL(22,4)) < 0 THEN 'Dr'
            WHEN CAST(TRY_CAST(trim(g.cash_amt) AS DOUBLE) AS DECIMAL(22,4)) > 0 THEN 'Cr' END AS dr_cr,
       abs(CAST(TRY_CAST(trim(g.cash_amt) AS DOUBLE) AS DECIMAL(22,4))) AS dc_amount
FROM gl_entries g
LEFT JOIN (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sierra_account_numbers
            ORDER BY account_number NULLS LAST, account_currency NULLS LAST, account_name NULLS LAST,
                     swift_code NULLS LAST, country NULLS LAST) AS rn
        FROM account_map WHERE sierra_account_numbers IS NOT NULL) t
    WHERE rn = 1
) m ON g.entity_id = m.sierra_account_numbers
WHERE g.cash_amt IS NULL
   OR regexp_full_match(trim(g.cash_amt), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')

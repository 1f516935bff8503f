WITH first_gl AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sierra_account_numbers
            ORDER BY account_number NULLS LAST, account_currency NULLS LAST, account_name NULLS LAST,
                     swift_code NULLS LAST, country NULLS LAST) AS rn
        FROM account_map WHERE sierra_account_numbers IS NOT NULL) t WHERE rn = 1
),
first_sw AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_number
            ORDER BY account_number NULLS LAST, account_currency NULLS LAST, account_name NULLS LAST,
                     swift_code NULLS LAST, country NULLS LAST) AS rn
        FROM account_map WHERE account_number IS NOT NULL) t WHERE rn = 1
),
lines AS (
    SELECT 'NOSTRO_GL' AS side, g.feed_file_name, g.line_no, g.entity_id AS account_key,
           g.trans_num AS reference_1, g.external_tx_num AS reference_2, g.cash_amt AS amount_text,
           m.account_name, m.account_currency, m.account_number, m.swift_code, m.country
    FROM gl_entries g LEFT JOIN first_gl m ON g.entity_id = m.sierra_account_numbers
    UNION ALL
    SELECT 'NOSTRO_SWIFT', s.feed_file_name, s.line_no, s.nostro_account,
           s.transation_reference, s.institution_reference, s.amount,
           m.account_name, m.account_currency, m.account_number, m.swift_code, m.country
    FROM swift_lines s LEFT JOIN first_sw m ON s.nostro_account = m.account_number
),
amounts AS (
    SELECT *, CASE WHEN regexp_full_match(trim(amount_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                   THEN CAST(TRY_CAST(trim(amount_text) AS DOUBLE) AS DECIMAL(22,4)) END AS amt
    FROM lines
)
SELECT side, feed_file_name, line_no, account_key, reference_1, reference_2, amount_text,
       account_name, account_currency, account_number, swift_code, country,
       CASE WHEN amt < 0 THEN 'Dr' WHEN amt > 0 THEN 'Cr' END AS dr_cr, abs(amt) AS dc_amount
FROM amounts

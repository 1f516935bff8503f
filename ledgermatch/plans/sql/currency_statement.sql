-- uses: cascade_wide
WITH items AS (
    SELECT account_number AS account, side, value_date_text AS value_date, entity_currency AS currency,
           dr_cr, dc_amount AS amount, account_name, feed_file_name, line_no, 0 AS so
    FROM cascade_wide WHERE matching_rule = 'Unmatched' AND side = 'NOSTRO_GL' AND entity_currency = 'USD'
    UNION ALL
    SELECT nostro_account, side, value_date_text, account_currency, dr_cr, dc_amount, account_name,
           feed_file_name, line_no, 1
    FROM cascade_wide WHERE matching_rule = 'Unmatched' AND side = 'NOSTRO_SWIFT' AND account_currency = 'USD'
),
kept AS (SELECT * FROM items WHERE account IS NOT NULL),
names AS (
    SELECT account, account_name FROM (
        SELECT account, account_name, row_number() OVER (PARTITION BY account
                                      ORDER BY so, feed_file_name, line_no, account_name NULLS FIRST) AS rn
        FROM kept) t WHERE rn = 1
),
totals AS (
    SELECT account,
           count(*) FILTER (WHERE dr_cr = 'Cr') AS cn, coalesce(sum(amount) FILTER (WHERE dr_cr = 'Cr'), 0) AS ca,
           count(*) FILTER (WHERE dr_cr = 'Dr') AS dn, coalesce(sum(amount) FILTER (WHERE dr_cr = 'Dr'), 0) AS da
    FROM kept GROUP BY account
)
SELECT t.account AS account_number, 1 AS line_no, 'banner' AS line_type,
       printf('Account_Number: %s  Account_Name: %s  Total_Credit_Count: %d  Total_Credit_Amount: %.2f  Total_Debit_Count: %d  Total_Debit_Amount: %.2f',
              t.account, coalesce(n.account_name, 'None'), t.cn, CAST(t.ca AS DOUBLE), t.dn, CAST(t.da AS DOUBLE)) AS banner,
       NULL AS side, NULL AS value_date, NULL AS currency, NULL AS dr_cr,
       NULL::DECIMAL(22,4) AS amount, NULL::DECIMAL(22,4) AS debit_amount, NULL::DECIMAL(22,4) AS credit_amount
FROM totals t JOIN names n ON n.account = t.account
UNION ALL
SELECT account, 3, 'heading', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM totals
UNION ALL
SELECT account,
       CAST(3 + row_number() OVER (PARTITION BY account ORDER BY so, feed_file_name, line_no) AS INTEGER),
       'item', NULL, side, value_date, currency, dr_cr, amount,
       CASE WHEN dr_cr = 'Dr' THEN amount ELSE 0 END,
       CASE WHEN dr_cr = 'Cr' THEN amount ELSE 0 END
FROM kept

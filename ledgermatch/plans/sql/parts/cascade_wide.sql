-- Rule cascade written as explicit steps: per rule, the distinct key values
-- seen on both sides among still-unlabelled rows, then an EXISTS test.
-- Wide form: the labelled rows with the columns the derived reports need.
WITH gl AS (
    SELECT g.feed_file_name, g.line_no, g.trans_num, g.external_tx_num,
           m.account_number, m.account_currency, m.account_name,
           g.entity_currency, g.val_settle_date AS value_date_text, g.cash_amt AS amount_text,
           CAST(NULL AS VARCHAR) AS nostro_account, g.trade_remarks_1 AS narrative,
           CAST(TRY_CAST(trim(g.cash_amt) AS DOUBLE) AS DECIMAL(22,4)) AS amount
    FROM gl_entries g
    LEFT JOIN account_map m ON g.entity_id = m.sierra_account_numbers
    WHERE g.cash_amt IS NULL OR trim(g.cash_amt) = ''
       OR regexp_full_match(trim(g.cash_amt), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
),
sw AS (
    SELECT s.feed_file_name, s.line_no, s.transation_reference, s.institution_reference,
           m.account_number, m.account_currency, m.account_name,
           CAST(NULL AS VARCHAR) AS entity_currency, s.value_date AS value_date_text, s.amount AS amount_text,
           s.nostro_account, s.information AS narrative,
           CASE WHEN regexp_full_match(trim(s.amount), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN CAST(TRY_CAST(trim(s.amount) AS DOUBLE) AS DECIMAL(22,4)) END AS amount
    FROM swift_lines s
    LEFT JOIN account_map m ON s.nostro_account = m.account_number
),
rows0 AS (
    SELECT 'NOSTRO_GL' AS side, feed_file_name, line_no, account_number, account_currency,
           account_name, entity_currency, value_date_text, amount_text, nostro_account, narrative,
           CASE WHEN amount < 0 THEN 'Dr' ELSE 'Cr' END AS dr_cr, abs(amount) AS dc_amount,
           trans_num AS ref1, external_tx_num AS ref2, external_tx_num AS ref3
    FROM gl
    UNION ALL
    SELECT 'NOSTRO_SWIFT', feed_file_name, line_no, account_number, account_currency,
           account_name, entity_currency, value_date_text, amount_text, nostro_account, narrative,
           CASE WHEN amount < 0 THEN 'Dr' ELSE 'Cr' END, abs(amount),
           transation_reference, institution_reference, transation_reference
    FROM sw
),
k1 AS (
    SELECT ref1 AS ref, dc_amount, account_currency FROM rows0
    WHERE side = 'NOSTRO_GL' AND ref1 IS NOT NULL AND dc_amount IS NOT NULL AND account_currency IS NOT NULL
    INTERSECT
    SELECT ref1, dc_amount, account_currency FROM rows0
    WHERE side = 'NOSTRO_SWIFT' AND ref1 IS NOT NULL AND dc_amount IS NOT NULL AND account_currency IS NOT NULL
),
rows1 AS (
    SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM k1 WHERE k1.ref = r.ref1 AND k1.dc_amount = r.dc_amount
                                   AND k1.account_currency = r.account_currency)
                     THEN 'Rule 1' END AS lab
    FROM rows0 r
),
k2 AS (
    SELECT ref2 AS ref, dc_amount, account_currency FROM rows1
    WHERE lab IS NULL AND side = 'NOSTRO_GL' AND ref2 IS NOT NULL AND dc_amount IS NOT NULL AND account_currency IS NOT NULL
    INTERSECT
    SELECT ref2, dc_amount, account_currency FROM rows1
    WHERE lab IS NULL AND side = 'NOSTRO_SWIFT' AND ref2 IS NOT NULL AND dc_amount IS NOT NULL AND account_currency IS NOT NULL
),
rows2 AS (
    SELECT r.* REPLACE (
        CASE WHEN r.lab IS NOT NULL THEN r.lab
             WHEN EXISTS (SELECT 1 FROM k2 WHERE k2.ref = r.ref2 AND k2.dc_amount = r.dc_amount
                          AND k2.account_currency = r.account_currency) THEN 'Rule 2' END AS lab)
    FROM rows1 r
),
k3 AS (
    SELECT ref3 AS ref, dc_amount, account_currency FROM rows2
    WHERE lab IS NULL AND side = 'NOSTRO_GL' AND ref3 IS NOT NULL AND dc_amount IS NOT NULL AND account_currency IS NOT NULL
    INTERSECT
    SELECT ref3, dc_amount, account_currency FROM rows2
    WHERE lab IS NULL AND side = 'NOSTRO_SWIFT' AND ref3 IS NOT NULL AND dc_amount IS NOT NULL AND account_currency IS NOT NULL
),
rows3 AS (
    SELECT r.* REPLACE (
        CASE WHEN r.lab IS NOT NULL THEN r.lab
             WHEN EXISTS (SELECT 1 FROM k3 WHERE k3.ref = r.ref3 AND k3.dc_amount = r.dc_amount
                          AND k3.account_currency = r.account_currency) THEN 'Rule 3' END AS lab)
    FROM rows2 r
)
SELECT side, feed_file_name, line_no, account_number, account_currency, account_name,
       entity_currency, value_date_text, amount_text, nostro_account, narrative, dr_cr, dc_amount,
       ref1 AS reference_1, ref2 AS reference_2,
       coalesce(lab, 'Unmatched') AS matching_rule,
       CASE WHEN side = 'NOSTRO_GL' THEN
                coalesce(CASE WHEN regexp_full_match(value_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              THEN CAST(try_strptime(value_date_text, '%Y-%m-%d') AS DATE) END,
                         CASE WHEN regexp_full_match(value_date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                              THEN CAST(try_strptime(value_date_text, '%d/%m/%Y') AS DATE) END)
            ELSE
                coalesce(CASE WHEN regexp_full_match(value_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              THEN CAST(try_strptime(value_date_text, '%Y-%m-%d') AS DATE) END,
                         CASE WHEN regexp_full_match(value_date_text, '[0-9]{6}')
                              THEN CAST(try_strptime('20' || value_date_text, '%Y%m%d') AS DATE) END)
       END AS value_day
FROM rows3

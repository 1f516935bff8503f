-- uses: cascade_ledger, reversal_pairs
-- Feed lines and corrections as ledger rows, with reversals and carried-forward breaks marked.
WITH correction AS (
    SELECT side, feed_file_name, line_no, value_date, m.account_number, m.account_currency,
           trim(amount) AS amount_text,
           coalesce(regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) AS readable
    FROM correction_entries c LEFT JOIN account_map m
      ON c.account_key = CASE c.side WHEN 'NOSTRO_GL' THEN m.sierra_account_numbers ELSE m.account_number END
    WHERE side IN ('NOSTRO_GL', 'NOSTRO_SWIFT')
),
valued AS (
    SELECT *, CASE WHEN readable THEN CAST(TRY_CAST(amount_text AS DOUBLE) AS DECIMAL(22,4)) END AS amount,
           CASE WHEN regexp_full_match(value_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(value_date, '%Y-%m-%d') AS DATE)
                WHEN side = 'NOSTRO_GL' AND regexp_full_match(value_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(value_date, '%d/%m/%Y') AS DATE)
                WHEN side = 'NOSTRO_SWIFT' AND regexp_full_match(value_date, '[0-9]{6}')
                THEN CAST(try_strptime('20' || value_date, '%Y%m%d') AS DATE) END AS value_day
    FROM correction
    WHERE side = 'NOSTRO_SWIFT' OR readable OR coalesce(amount_text, '') = ''
),
entry AS (
    SELECT source, false AS corrects, feed_file_name, line_no, gl_number, matching_status, dc_amount,
           total_debit, total_credit, ageing
    FROM cascade_ledger
    UNION ALL
    SELECT side, true, feed_file_name, line_no, account_number, 'UNMATCHED', abs(amount),
           CASE WHEN amount < 0 THEN abs(amount) ELSE 0 END,
           CASE WHEN amount IS NULL THEN NULL WHEN amount < 0 THEN 0 ELSE amount END,
           DATE '2026-12-31' - value_day
    FROM valued
)
SELECT e.* EXCLUDE (matching_status),
       CASE WHEN matching_status = 'UNMATCHED' AND ageing > 0 THEN 'Y' ELSE 'N' END AS carry_forward,
       CASE WHEN EXISTS (SELECT 1 FROM reversal_pairs p WHERE p.side = e.source
                          AND ((p.debit_is_correction = e.corrects AND p.debit_feed_file_name = e.feed_file_name AND p.debit_line_no = e.line_no)
                            OR (p.credit_is_correction = e.corrects AND p.credit_feed_file_name = e.feed_file_name AND p.credit_line_no = e.line_no)))
            THEN 'Reversal' ELSE matching_status END AS matching_status
FROM entry e

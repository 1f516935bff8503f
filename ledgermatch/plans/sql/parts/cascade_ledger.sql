-- uses: cascade_wide
-- Consolidated-ledger rows from the cascade, aged to 2026-12-31.
SELECT side AS source, feed_file_name, line_no, account_number AS gl_number, account_currency AS currency,
       CASE WHEN matching_rule = 'Unmatched' THEN 'UNMATCHED' ELSE 'MATCHED' END AS matching_status,
       dc_amount, dr_cr AS dr_cr_ind,
       CAST(CASE WHEN dr_cr = 'Dr' THEN dc_amount ELSE 0 END AS DECIMAL(22,4)) AS total_debit,
       CAST(CASE WHEN dr_cr = 'Cr' THEN dc_amount ELSE 0 END AS DECIMAL(22,4)) AS total_credit,
       'N' AS carry_forward,
       CAST(DATE '2026-12-31' - value_day AS INTEGER) AS ageing
FROM cascade_wide

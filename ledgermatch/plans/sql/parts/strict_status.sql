-- uses: strict_gl, strict_sw
-- Both sides left-joined to the other with the literal three-way OR condition.
WITH g AS (SELECT * FROM strict_gl WHERE account_currency IS NULL OR account_currency = 'USD'),
     s AS (SELECT * FROM strict_sw WHERE account_currency = 'USD')
SELECT 'NOSTRO_GL' AS side, g.feed_file_name, g.line_no, g.account_number, g.account_currency, g.dr_cr, g.dc_amount,
       CASE WHEN s.nostro_account IS NOT NULL THEN 'Matched' ELSE 'Unmatched' END AS match_status
FROM g LEFT JOIN s
  ON (g.account_number = s.nostro_account AND g.trans_num = s.transation_reference
      AND g.cash_amt = s.amount AND g.entity_currency = s.account_currency)
  OR (g.account_number = s.nostro_account AND g.external_tx_num = s.institution_reference
      AND g.cash_amt = s.amount AND g.entity_currency = s.account_currency)
  OR (g.account_number = s.nostro_account AND g.external_tx_num = s.transation_reference
      AND g.cash_amt = s.amount AND g.entity_currency = s.account_currency)
UNION ALL
SELECT 'NOSTRO_SWIFT', s.feed_file_name, s.line_no, s.account_number, s.account_currency, s.dr_cr, s.dc_amount,
       CASE WHEN g.account_number IS NOT NULL THEN 'Matched' ELSE 'Unmatched' END
FROM s LEFT JOIN g
  ON (g.account_number = s.nostro_account AND g.trans_num = s.transation_reference
      AND g.cash_amt = s.amount AND g.entity_currency = s.account_currency)
  OR (g.account_number = s.nostro_account AND g.external_tx_num = s.institution_reference
      AND g.cash_amt = s.amount AND g.entity_currency = s.account_currency)
  OR (g.account_number = s.nostro_account AND g.external_tx_num = s.transation_reference
      AND g.cash_amt = s.amount AND g.entity_currency = s.account_currency)

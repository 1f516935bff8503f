-- uses: strict_gl, strict_sw
-- Every strict pair, by the literal three-way OR join.
SELECT g.feed_file_name AS gl_feed_file_name, g.line_no AS gl_line_no, g.loaded_at AS gl_loaded_at,
       s.feed_file_name AS swift_feed_file_name, s.line_no AS swift_line_no, s.loaded_at AS swift_loaded_at,
       g.account_number, g.cash_amt AS amount_text,
       coalesce(g.trans_num = s.transation_reference, false) AS rule_1,
       coalesce(g.external_tx_num = s.institution_reference, false) AS rule_2,
       coalesce(g.external_tx_num = s.transation_reference, false) AS rule_3
FROM (SELECT * FROM strict_gl WHERE account_currency IS NULL OR account_currency = 'USD') g
JOIN (SELECT * FROM strict_sw WHERE account_currency = 'USD') s
  ON (g.account_number = s.nostro_account AND g.trans_num = s.transation_reference
      AND g.cash_amt = s.amount AND g.entity_currency = s.account_currency)
  OR (g.account_number = s.nostro_account AND g.external_tx_num = s.institution_reference
      AND g.cash_amt = s.amount AND g.entity_currency = s.account_currency)
  OR (g.account_number = s.nostro_account AND g.external_tx_num = s.transation_reference
      AND g.cash_amt = s.amount AND g.entity_currency = s.account_currency)

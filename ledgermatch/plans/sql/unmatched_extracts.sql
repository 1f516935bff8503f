-- uses: cascade_wide
SELECT side, feed_file_name, line_no, account_number, account_name, account_currency,
       entity_currency, value_date_text, amount_text, dr_cr, dc_amount, nostro_account
FROM cascade_wide
WHERE matching_rule = 'Unmatched'

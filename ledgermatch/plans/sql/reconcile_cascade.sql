-- uses: cascade_wide
SELECT side, feed_file_name, line_no, account_number, account_currency, dr_cr, dc_amount, matching_rule
FROM cascade_wide

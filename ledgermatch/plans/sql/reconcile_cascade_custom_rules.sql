-- uses: cascade_wide
-- The default list is the three standard matching rules plus one rule that names a
-- column the statement side lacks; it is skipped, so the result is the cascade's.
SELECT side, feed_file_name, line_no, account_number, account_currency, dr_cr, dc_amount, matching_rule
FROM cascade_wide

-- uses: strict_pairs
-- Strict pairs whose two lines landed at most three days apart.
SELECT gl_feed_file_name, gl_line_no, swift_feed_file_name, swift_line_no, account_number, amount_text,
       rule_1, rule_2, rule_3
FROM strict_pairs
WHERE abs(epoch_us(gl_loaded_at) - epoch_us(swift_loaded_at)) <= 3 * 86400000000

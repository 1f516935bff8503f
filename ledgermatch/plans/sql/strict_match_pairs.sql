-- uses: strict_pairs
SELECT gl_feed_file_name, gl_line_no, swift_feed_file_name, swift_line_no, account_number, amount_text,
       rule_1, rule_2, rule_3
FROM strict_pairs

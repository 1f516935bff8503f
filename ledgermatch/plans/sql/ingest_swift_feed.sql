-- uses: distinct_lines
SELECT d.feed_file_name, d.line_no, s.nostro_account, d.value_date, s.transation_reference,
       s.institution_reference, d.amount, s.currency_dr_cr, d.loaded_at
FROM distinct_lines d
JOIN (SELECT DISTINCT feed_file_name, line_no, nostro_account, transation_reference, institution_reference,
             currency_dr_cr
      FROM swift_lines) s USING (feed_file_name, line_no)
WHERE d.side = 'NOSTRO_SWIFT'

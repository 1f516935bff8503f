-- uses: distinct_lines
SELECT side, feed_file_name, line_no, account_key, value_date, reference_1, reference_2, amount, loaded_at
FROM distinct_lines
WHERE NOT (side = 'NOSTRO_GL' AND bad_amount)

-- uses: distinct_lines
WITH checked AS (
    SELECT d.side, d.feed_file_name, d.line_no,
           d.bad_amount, d.missing_amount,
           d.value_date IS NULL AS bad_value_date,
           NOT EXISTS (SELECT 1 FROM account_map m
                       WHERE (d.side = 'NOSTRO_GL' AND m.sierra_account_numbers = d.account_key)
                          OR (d.side = 'NOSTRO_SWIFT' AND m.account_number = d.account_key)) AS unmapped_account,
           d.reference_1 IS NULL AND d.reference_2 IS NULL AS no_reference,
           d.side = 'NOSTRO_GL'
             AND EXISTS (SELECT 1 FROM account_map m WHERE m.sierra_account_numbers = d.account_key)
             AND (d.currency IS NULL OR NOT EXISTS (
                    SELECT 1 FROM account_map m
                    WHERE m.sierra_account_numbers = d.account_key AND m.account_currency = d.currency))
             AS currency_differs
    FROM distinct_lines d
)
SELECT side, feed_file_name, line_no,
       list_sort(list_filter([
           CASE WHEN bad_amount THEN 'bad_amount' END,
           CASE WHEN missing_amount THEN 'missing_amount' END,
           CASE WHEN bad_value_date THEN 'bad_value_date' END,
           CASE WHEN unmapped_account THEN 'unmapped_account' END,
           CASE WHEN no_reference THEN 'no_reference' END,
           CASE WHEN currency_differs THEN 'currency_differs' END], lambda x: x IS NOT NULL)) AS problems
FROM checked
WHERE bad_amount OR missing_amount OR bad_value_date OR unmapped_account OR no_reference OR currency_differs

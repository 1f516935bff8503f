-- uses: cascade_wide, distinct_lines
WITH unmatched AS (
    SELECT side, feed_file_name, line_no FROM cascade_wide
    GROUP BY ALL HAVING bool_and(matching_rule = 'Unmatched')
),
candidate AS (
    SELECT side, account_key, reference_1 AS reference, amount, false AS corrects, feed_file_name, line_no
    FROM distinct_lines JOIN unmatched USING (side, feed_file_name, line_no)
    UNION ALL
    SELECT DISTINCT side, account_key, related_reference,
           CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(TRY_CAST(trim(amount) AS DOUBLE) AS DECIMAL(22,4)) END,
           true, feed_file_name, line_no
    FROM correction_entries
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY side, account_key, reference, amount
                                 ORDER BY corrects, feed_file_name, line_no) AS nth
    FROM candidate
    WHERE upper(trim(reference)) <> 'NONREF' AND account_key IS NOT NULL AND side IS NOT NULL AND amount <> 0
)
SELECT d.side, d.account_key, d.reference, c.amount,
       d.corrects AS debit_is_correction, d.feed_file_name AS debit_feed_file_name, d.line_no AS debit_line_no,
       c.corrects AS credit_is_correction, c.feed_file_name AS credit_feed_file_name, c.line_no AS credit_line_no
FROM ranked d JOIN ranked c
  ON d.side = c.side AND d.account_key = c.account_key AND d.reference = c.reference
 AND d.amount = -c.amount AND d.nth = c.nth
WHERE d.amount < 0

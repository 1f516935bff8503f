-- uses: distinct_lines
WITH chosen AS (
    SELECT 'NOSTRO_GL' AS side, sierra_account_numbers AS account_key, * FROM account_map
    UNION ALL
    SELECT 'NOSTRO_SWIFT', account_number, * FROM account_map
),
first_mapping AS (
    SELECT side, account_key, account_currency FROM chosen WHERE account_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, account_key
        ORDER BY account_number NULLS LAST, account_currency NULLS LAST, account_name NULLS LAST,
                 swift_code NULLS LAST, country NULLS LAST) = 1
),
lines AS (
    SELECT d.side, feed_file_name, line_no, value_date, abs(amount) AS dc_amount, account_currency AS currency,
           reference_1 AS ref1, reference_2 AS ref2,
           CASE d.side WHEN 'NOSTRO_GL' THEN reference_2 ELSE reference_1 END AS ref3
    FROM distinct_lines d LEFT JOIN first_mapping m ON d.side = m.side AND d.account_key = m.account_key
    WHERE d.side = 'NOSTRO_SWIFT' OR NOT bad_amount
),
nth1 AS (
    SELECT *, row_number() OVER (PARTITION BY side, ref1, dc_amount, currency
                                 ORDER BY value_date NULLS LAST, feed_file_name, line_no) AS nth
    FROM lines WHERE ref1 IS NOT NULL AND dc_amount IS NOT NULL AND currency IS NOT NULL
),
pairs1 AS (
    SELECT g.feed_file_name AS g_file, g.line_no AS g_line, s.feed_file_name AS s_file, s.line_no AS s_line,
           g.currency, g.dc_amount, 'Rule 1' AS matching_rule
    FROM nth1 g JOIN nth1 s USING (ref1, dc_amount, currency, nth)
    WHERE g.side = 'NOSTRO_GL' AND s.side = 'NOSTRO_SWIFT'
),
left1 AS (
    SELECT * FROM lines l WHERE NOT EXISTS (
        SELECT 1 FROM pairs1 WHERE l.side = 'NOSTRO_GL' AND g_file = l.feed_file_name AND g_line = l.line_no)
    AND NOT EXISTS (
        SELECT 1 FROM pairs1 WHERE l.side = 'NOSTRO_SWIFT' AND s_file = l.feed_file_name AND s_line = l.line_no)
),
nth2 AS (
    SELECT *, row_number() OVER (PARTITION BY side, ref2, dc_amount, currency
                                 ORDER BY value_date NULLS LAST, feed_file_name, line_no) AS nth
    FROM left1 WHERE ref2 IS NOT NULL AND dc_amount IS NOT NULL AND currency IS NOT NULL
),
pairs2 AS (
    SELECT g.feed_file_name AS g_file, g.line_no AS g_line, s.feed_file_name AS s_file, s.line_no AS s_line,
           g.currency, g.dc_amount, 'Rule 2' AS matching_rule
    FROM nth2 g JOIN nth2 s USING (ref2, dc_amount, currency, nth)
    WHERE g.side = 'NOSTRO_GL' AND s.side = 'NOSTRO_SWIFT'
),
left2 AS (
    SELECT * FROM left1 l WHERE NOT EXISTS (
        SELECT 1 FROM pairs2 WHERE l.side = 'NOSTRO_GL' AND g_file = l.feed_file_name AND g_line = l.line_no)
    AND NOT EXISTS (
        SELECT 1 FROM pairs2 WHERE l.side = 'NOSTRO_SWIFT' AND s_file = l.feed_file_name AND s_line = l.line_no)
),
nth3 AS (
    SELECT *, row_number() OVER (PARTITION BY side, ref3, dc_amount, currency
                                 ORDER BY value_date NULLS LAST, feed_file_name, line_no) AS nth
    FROM left2 WHERE ref3 IS NOT NULL AND dc_amount IS NOT NULL AND currency IS NOT NULL
),
pairs3 AS (
    SELECT g.feed_file_name AS g_file, g.line_no AS g_line, s.feed_file_name AS s_file, s.line_no AS s_line,
           g.currency, g.dc_amount, 'Rule 3' AS matching_rule
    FROM nth3 g JOIN nth3 s USING (ref3, dc_amount, currency, nth)
    WHERE g.side = 'NOSTRO_GL' AND s.side = 'NOSTRO_SWIFT'
),
left3 AS (
    SELECT * FROM left2 l WHERE NOT EXISTS (
        SELECT 1 FROM pairs3 WHERE l.side = 'NOSTRO_GL' AND g_file = l.feed_file_name AND g_line = l.line_no)
    AND NOT EXISTS (
        SELECT 1 FROM pairs3 WHERE l.side = 'NOSTRO_SWIFT' AND s_file = l.feed_file_name AND s_line = l.line_no)
)
SELECT * FROM pairs1 UNION ALL SELECT * FROM pairs2 UNION ALL SELECT * FROM pairs3
UNION ALL
SELECT CASE side WHEN 'NOSTRO_GL' THEN feed_file_name END, CASE side WHEN 'NOSTRO_GL' THEN line_no END,
       CASE side WHEN 'NOSTRO_SWIFT' THEN feed_file_name END, CASE side WHEN 'NOSTRO_SWIFT' THEN line_no END,
       currency, dc_amount, 'Unmatched'
FROM left3

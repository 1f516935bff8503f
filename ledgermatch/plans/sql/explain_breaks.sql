-- uses: cascade_wide
-- Every open row against all rows of the other side that share a reference.
WITH refs AS (
    SELECT side, account_currency, dc_amount, rule, ref
    FROM (SELECT *, unnest([1, 2, 3]) AS rule,
                 unnest([reference_1, reference_2, CASE side WHEN 'NOSTRO_GL' THEN reference_2 ELSE reference_1 END]) AS ref
          FROM cascade_wide)
    WHERE ref IS NOT NULL
),
open_row AS (
    SELECT row_number() OVER () AS id, * FROM cascade_wide WHERE matching_rule = 'Unmatched'
),
related AS (
    SELECT o.id, r.account_currency = o.account_currency AS same_currency, r.dc_amount = o.dc_amount AS same_amount,
           abs(r.dc_amount - o.dc_amount) AS gap
    FROM open_row o JOIN refs r ON r.side <> o.side
     AND r.ref = CASE r.rule WHEN 1 THEN o.reference_1 WHEN 2 THEN o.reference_2
                             ELSE CASE o.side WHEN 'NOSTRO_GL' THEN o.reference_2 ELSE o.reference_1 END END
),
facts AS (
    SELECT id, bool_or(coalesce(same_currency AND same_amount, false)) AS taken, bool_or(coalesce(same_currency, false)) AS currency,
           bool_or(coalesce(same_amount, false)) AS amount, min(gap) FILTER (WHERE same_currency) AS gap
    FROM related GROUP BY id
),
told AS (
    SELECT o.*, gap, CASE WHEN account_currency IS NULL THEN 'no_currency' WHEN dc_amount IS NULL THEN 'no_amount'
                     WHEN f.id IS NULL THEN 'no_counterpart' WHEN taken THEN 'counterpart_taken'
                     WHEN currency THEN 'amount_differs' WHEN f.amount THEN 'currency_differs' ELSE 'both_differ' END AS reason
    FROM open_row o LEFT JOIN facts f USING (id)
)
SELECT side, feed_file_name, line_no, account_number, account_currency, dr_cr, dc_amount, reason,
       CASE WHEN reason = 'amount_differs' THEN gap END AS amount_gap
FROM told

SELECT gl_number, CAST(rnk AS INTEGER) AS rank, sheet, row_no, source, currency, ageing, dc_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY gl_number
                                 ORDER BY ageing DESC, dc_amount DESC NULLS LAST, sheet, row_no) AS rnk
    FROM ledger_status
    WHERE matching_status = 'UNMATCHED' AND gl_number IS NOT NULL AND ageing IS NOT NULL
) t
WHERE rnk <= 10

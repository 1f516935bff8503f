SELECT gl_number,
       CAST(count(*) FILTER (WHERE dr_cr_ind = 'Cr') AS BIGINT) AS credit_count,
       CAST(coalesce(sum(dc_amount) FILTER (WHERE dr_cr_ind = 'Cr'), 0) AS DECIMAL(28,2)) AS credit_amount,
       CAST(count(*) FILTER (WHERE dr_cr_ind = 'Dr') AS BIGINT) AS debit_count,
       CAST(coalesce(sum(dc_amount) FILTER (WHERE dr_cr_ind = 'Dr'), 0) AS DECIMAL(28,2)) AS debit_amount
FROM ledger_status
WHERE matching_status = 'UNMATCHED' AND source IN ('NOSTRO_GL', 'NOSTRO_SWIFT') AND gl_number IS NOT NULL
GROUP BY gl_number

SELECT column_name, value, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT gl_number) AS BIGINT) AS account_count
FROM (
    SELECT 'matching_status' AS column_name, matching_status AS value, gl_number FROM ledger_status
    WHERE matching_status IS NULL OR matching_status NOT IN ('MATCHED', 'UNMATCHED', 'Reversal')
    UNION ALL
    SELECT 'carry_forward', carry_forward, gl_number FROM ledger_status
    WHERE carry_forward IS NULL OR carry_forward NOT IN ('Y', 'N')
    UNION ALL
    SELECT 'source', source, gl_number FROM ledger_status
    WHERE source IS NULL OR source NOT IN ('NOSTRO_GL', 'NOSTRO_SWIFT')
    UNION ALL
    SELECT 'dr_cr_ind', dr_cr_ind, gl_number FROM ledger_status
    WHERE dr_cr_ind IS NULL OR dr_cr_ind NOT IN ('Dr', 'Cr')
    UNION ALL
    SELECT 'source_vs_sheet', source, gl_number FROM ledger_status
    WHERE source IS NOT NULL AND source <> sheet
) t
GROUP BY column_name, value

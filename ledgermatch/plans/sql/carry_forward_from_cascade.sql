-- uses: cascade_ledger
SELECT * REPLACE (CASE WHEN matching_status = 'UNMATCHED' AND ageing > 0 THEN 'Y' ELSE 'N' END AS carry_forward)
FROM cascade_ledger

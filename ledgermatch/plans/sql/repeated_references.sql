-- uses: distinct_lines
SELECT side, ref_column, reference, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT account_key) AS BIGINT) AS account_count
FROM (
    SELECT side, CASE WHEN side = 'NOSTRO_GL' THEN 'trans_num' ELSE 'transation_reference' END AS ref_column,
           reference_1 AS reference, account_key FROM distinct_lines
    UNION ALL
    SELECT side, CASE WHEN side = 'NOSTRO_GL' THEN 'external_tx_num' ELSE 'institution_reference' END,
           reference_2, account_key FROM distinct_lines
) t
WHERE reference IS NOT NULL
GROUP BY side, ref_column, reference
HAVING count(*) >= 2

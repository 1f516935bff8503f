-- uses: strict_gl, strict_sw
SELECT side, reason, CAST(count(*) AS BIGINT) AS row_count,
       CAST(coalesce(sum(dc_amount), 0) AS DECIMAL(38,4)) AS amount_sum
FROM (
    SELECT 'NOSTRO_GL' AS side, 'other_currency' AS reason, dc_amount FROM strict_gl
    WHERE account_currency IS NOT NULL AND account_currency <> 'USD'
    UNION ALL
    SELECT 'NOSTRO_SWIFT', 'unmapped', dc_amount FROM strict_sw WHERE account_number IS NULL
    UNION ALL
    SELECT 'NOSTRO_SWIFT', 'other_currency', dc_amount FROM strict_sw
    WHERE account_number IS NOT NULL AND account_currency IS NOT NULL AND account_currency <> 'USD'
) t
GROUP BY side, reason

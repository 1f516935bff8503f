-- uses: cascade_wide
SELECT side, account_number, account_currency, matching_rule,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(coalesce(sum(dc_amount), 0) AS DECIMAL(38,4)) AS dc_amount_sum
FROM cascade_wide
GROUP BY side, account_number, account_currency, matching_rule

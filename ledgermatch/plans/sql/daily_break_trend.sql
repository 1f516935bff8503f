-- uses: cascade_wide
SELECT side, value_day AS value_date, account_currency,
       CAST(count(*) AS BIGINT) AS open_count,
       CAST(coalesce(sum(dc_amount), 0) AS DECIMAL(38,4)) AS open_amount
FROM cascade_wide
WHERE matching_rule = 'Unmatched' AND value_day IS NOT NULL
GROUP BY side, value_day, account_currency

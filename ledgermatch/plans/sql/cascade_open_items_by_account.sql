-- uses: cascade_wide
SELECT side, account_number, account_currency,
       CAST(count(*) AS BIGINT) AS open_count,
       CAST(coalesce(sum(dc_amount) FILTER (WHERE dr_cr = 'Dr'), 0) AS DECIMAL(38,4)) AS open_debit_amount,
       CAST(coalesce(sum(dc_amount) FILTER (WHERE dr_cr = 'Cr'), 0) AS DECIMAL(38,4)) AS open_credit_amount,
       min(value_day) AS oldest_value_date
FROM cascade_wide
WHERE matching_rule = 'Unmatched'
GROUP BY side, account_number, account_currency

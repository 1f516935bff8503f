-- uses: distinct_lines
-- Lines landing after the UTC midnight ending their day plus three days are late.
SELECT side, account_key, value_date, CAST(count(*) AS BIGINT) AS line_count,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,4)) AS debit_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,4)) AS credit_amount
FROM distinct_lines
WHERE value_date IS NOT NULL
  AND epoch_us(loaded_at) <= (date_diff('day', DATE '1970-01-01', value_date) + 1 + 3) * 86400000000
GROUP BY side, account_key, value_date

-- uses: feed_lines
SELECT side, account_key AS raw_key, CAST(count(*) AS BIGINT) AS row_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM feed_lines f
WHERE NOT EXISTS (
    SELECT 1 FROM account_map m
    WHERE (f.side = 'NOSTRO_GL' AND m.sierra_account_numbers = f.account_key)
       OR (f.side = 'NOSTRO_SWIFT' AND m.account_number = f.account_key))
GROUP BY side, account_key

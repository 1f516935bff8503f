-- uses: distinct_lines
WITH totals AS (SELECT side, count(*) AS total FROM distinct_lines GROUP BY side),
counts AS (
    SELECT side, account_key, count(*) AS line_count FROM distinct_lines
    WHERE account_key IS NOT NULL GROUP BY side, account_key
)
SELECT c.side, c.account_key, CAST(c.line_count AS BIGINT) AS line_count,
       CAST(c.line_count AS DOUBLE) / t.total AS share
FROM counts c JOIN totals t USING (side)
WHERE CAST(c.line_count AS DOUBLE) / t.total >= 0.01

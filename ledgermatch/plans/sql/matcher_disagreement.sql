-- uses: cascade_wide, strict_status
WITH c AS (
    SELECT side, feed_file_name, line_no,
           min(CASE matching_rule WHEN 'Rule 1' THEN 1 WHEN 'Rule 2' THEN 2 WHEN 'Rule 3' THEN 3 ELSE 4 END) AS best
    FROM cascade_wide GROUP BY side, feed_file_name, line_no
),
s AS (
    SELECT side, feed_file_name, line_no, bool_or(match_status = 'Matched') AS hit
    FROM strict_status GROUP BY side, feed_file_name, line_no
)
SELECT c.side, c.feed_file_name, c.line_no,
       CASE c.best WHEN 1 THEN 'Rule 1' WHEN 2 THEN 'Rule 2' WHEN 3 THEN 'Rule 3' ELSE 'Unmatched' END AS cascade_rule,
       CASE WHEN s.hit THEN 'Matched' ELSE 'Unmatched' END AS strict_status
FROM c JOIN s USING (side, feed_file_name, line_no)
WHERE (c.best <= 3) <> s.hit

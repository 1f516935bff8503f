-- uses: feed_lines
SELECT side, feed_file_name, line_no, CAST(count(*) AS BIGINT) AS copies
FROM feed_lines GROUP BY side, feed_file_name, line_no HAVING count(*) > 1

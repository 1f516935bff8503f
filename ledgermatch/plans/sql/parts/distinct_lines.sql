-- uses: feed_lines
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY side, feed_file_name, line_no) AS rn FROM feed_lines
) t WHERE rn = 1

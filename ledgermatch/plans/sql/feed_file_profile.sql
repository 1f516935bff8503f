-- uses: feed_lines
SELECT side, feed_file_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeated_rows,
       max(line_no) AS max_line_no,
       CAST(count(DISTINCT line_no) FILTER (WHERE bad_amount) AS BIGINT) AS bad_amount_lines,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM feed_lines GROUP BY side, feed_file_name

-- uses: feed_lines
WITH delivered AS (
    SELECT feed_file_name, min(side) AS side, CAST(count(DISTINCT line_no) AS BIGINT) AS landed_rows
    FROM feed_lines GROUP BY feed_file_name
),
announced AS (SELECT DISTINCT feed_file_name, side, declared_rows FROM feed_manifest)
SELECT coalesce(a.feed_file_name, d.feed_file_name) AS feed_file_name,
       coalesce(a.side, d.side) AS side, a.declared_rows,
       coalesce(d.landed_rows, 0) AS landed_rows,
       CASE WHEN d.feed_file_name IS NULL THEN 'not_delivered'
            WHEN a.feed_file_name IS NULL THEN 'not_announced'
            WHEN a.declared_rows <> d.landed_rows THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM announced a FULL OUTER JOIN delivered d ON a.feed_file_name = d.feed_file_name

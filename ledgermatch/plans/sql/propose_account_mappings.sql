-- uses: distinct_lines
WITH marked AS (
    SELECT *, CASE side
        WHEN 'NOSTRO_GL' THEN EXISTS (SELECT 1 FROM account_map m WHERE m.sierra_account_numbers = account_key)
        ELSE EXISTS (SELECT 1 FROM account_map m WHERE m.account_number = account_key) END AS mapped
    FROM distinct_lines WHERE account_key IS NOT NULL
),
agreeing AS (
    SELECT g.side AS g_side, g.account_key AS g_key, g.mapped AS g_mapped, g.feed_file_name AS g_file, g.line_no AS g_line,
           s.side AS s_side, s.account_key AS s_key, s.mapped AS s_mapped, s.feed_file_name AS s_file, s.line_no AS s_line
    FROM marked g JOIN marked s ON abs(g.amount) = abs(s.amount)
     AND (g.reference_1 = s.reference_1 OR g.reference_2 = s.reference_2 OR g.reference_2 = s.reference_1)
    WHERE g.side = 'NOSTRO_GL' AND s.side = 'NOSTRO_SWIFT'
),
support AS (
    SELECT g_side AS side, g_key AS raw_key, s_key AS partner_key, g_file AS f, g_line AS l FROM agreeing WHERE NOT g_mapped AND s_mapped
    UNION
    SELECT s_side, s_key, g_key, s_file, s_line FROM agreeing WHERE NOT s_mapped AND g_mapped
)
SELECT side, raw_key, partner_key, count(*),
       (SELECT count(*) FROM marked m WHERE m.side = support.side AND m.account_key = support.raw_key)
FROM support GROUP BY side, raw_key, partner_key

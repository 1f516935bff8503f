-- uses: cascade_wide
SELECT g.side, g.matching_rule,
       CAST(count(c.side) AS BIGINT) AS row_count,
       CAST(coalesce(sum(c.dc_amount), 0) AS DECIMAL(38,4)) AS dc_amount_sum
FROM (SELECT * FROM (VALUES ('NOSTRO_GL'), ('NOSTRO_SWIFT')) s(side)
      CROSS JOIN (VALUES ('Rule 1'), ('Rule 2'), ('Rule 3'), ('Unmatched')) r(matching_rule)) g
LEFT JOIN cascade_wide c ON c.side = g.side AND c.matching_rule = g.matching_rule
GROUP BY g.side, g.matching_rule

-- uses: strict_pairs
-- Components by recursive reachability; the group is named by its least node.
WITH RECURSIVE
edges AS (
    SELECT DISTINCT {'r': 0, 's': 'NOSTRO_GL', 'f': gl_feed_file_name, 'l': gl_line_no} AS a,
                    {'r': 1, 's': 'NOSTRO_SWIFT', 'f': swift_feed_file_name, 'l': swift_line_no} AS b
    FROM strict_pairs
),
und AS (SELECT a AS n, b AS m FROM edges UNION SELECT b, a FROM edges),
reach(n, m) AS (
    SELECT n, n FROM und
    UNION
    SELECT r.n, u.m FROM reach r JOIN und u ON u.n = r.m
),
comp AS (SELECT n, min(m) AS c FROM reach GROUP BY n),
sizes AS (
    SELECT c, count(*) FILTER (WHERE n.r = 0) AS gl_lines, count(*) FILTER (WHERE n.r = 1) AS swift_lines
    FROM comp GROUP BY c
)
SELECT comp.n.s AS side, comp.n.f AS feed_file_name, comp.n.l AS line_no,
       comp.c.s || '|' || comp.c.f || '|' || CAST(comp.c.l AS VARCHAR) AS group_id,
       CAST(sizes.gl_lines AS BIGINT) AS gl_lines, CAST(sizes.swift_lines AS BIGINT) AS swift_lines
FROM comp JOIN sizes USING (c)

-- The ageing report summed over accounts.
WITH report AS (
WITH grid AS (
    SELECT a.gl_number, a.currency, s.source
    FROM (SELECT DISTINCT gl_number, currency FROM ledger_status WHERE gl_number IS NOT NULL) a
    CROSS JOIN (VALUES ('NOSTRO_GL'), ('NOSTRO_SWIFT')) s(source)
),
j AS (
    SELECT g.gl_number AS g_gl, g.currency AS g_ccy, g.source AS g_src, l.ageing, l.dc_amount
    FROM grid g
    LEFT JOIN ledger_status l
      ON l.gl_number = g.gl_number AND l.currency = g.currency AND l.source = g.source
     AND l.matching_status = 'UNMATCHED'
),
b AS (
    SELECT g_gl, g_ccy, g_src,
        CAST(count(*) FILTER (WHERE ageing BETWEEN 0 AND 5) AS BIGINT) AS c1,
        CAST(coalesce(sum(dc_amount) FILTER (WHERE ageing BETWEEN 0 AND 5), 0) AS DECIMAL(28,2)) AS v1,
        CAST(count(*) FILTER (WHERE ageing BETWEEN 6 AND 27) AS BIGINT) AS c2,
        CAST(coalesce(sum(dc_amount) FILTER (WHERE ageing BETWEEN 6 AND 27), 0) AS DECIMAL(28,2)) AS v2,
        CAST(count(*) FILTER (WHERE ageing BETWEEN 28 AND 59) AS BIGINT) AS c3,
        CAST(coalesce(sum(dc_amount) FILTER (WHERE ageing BETWEEN 28 AND 59), 0) AS DECIMAL(28,2)) AS v3,
        CAST(count(*) FILTER (WHERE ageing >= 60) AS BIGINT) AS c4,
        CAST(coalesce(sum(dc_amount) FILTER (WHERE ageing >= 60), 0) AS DECIMAL(28,2)) AS v4
    FROM j GROUP BY g_gl, g_ccy, g_src
)
SELECT g_gl AS gl_number, g_ccy AS currency, g_src AS source,
       c1 AS age_0_5_count, v1 AS age_0_5_value, c2 AS age_6_27_count, v2 AS age_6_27_value,
       c3 AS age_28_59_count, v3 AS age_28_59_value, c4 AS age_60_plus_count, v4 AS age_60_plus_value,
       c1 + c2 + c3 + c4 AS total_count, CAST(v1 + v2 + v3 + v4 AS DECIMAL(28,2)) AS total_value
FROM b
)
SELECT currency, source,
       CAST(sum(age_0_5_count) AS BIGINT) AS age_0_5_count, CAST(sum(age_0_5_value) AS DECIMAL(38,2)) AS age_0_5_value,
       CAST(sum(age_6_27_count) AS BIGINT) AS age_6_27_count, CAST(sum(age_6_27_value) AS DECIMAL(38,2)) AS age_6_27_value,
       CAST(sum(age_28_59_count) AS BIGINT) AS age_28_59_count, CAST(sum(age_28_59_value) AS DECIMAL(38,2)) AS age_28_59_value,
       CAST(sum(age_60_plus_count) AS BIGINT) AS age_60_plus_count, CAST(sum(age_60_plus_value) AS DECIMAL(38,2)) AS age_60_plus_value,
       CAST(sum(total_count) AS BIGINT) AS total_count, CAST(sum(total_value) AS DECIMAL(38,2)) AS total_value
FROM report GROUP BY currency, source

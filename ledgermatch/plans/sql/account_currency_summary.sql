-- Measures per account, currency and source; both keys must be equal.
WITH grid AS (
    SELECT a.gl_number, a.currency, s.source
    FROM (SELECT DISTINCT gl_number, currency FROM ledger_status) a
    CROSS JOIN (VALUES ('NOSTRO_GL'), ('NOSTRO_SWIFT')) s(source)
),
j AS (
    SELECT g.gl_number AS g_gl, g.currency AS g_ccy, g.source AS g_src, l.*,
           (l.source = g.source) AS own,
           (l.source = CASE g.source WHEN 'NOSTRO_GL' THEN 'NOSTRO_SWIFT' ELSE 'NOSTRO_GL' END
            AND l.matching_status = 'Reversal') AS rev
    FROM grid g LEFT JOIN ledger_status l ON l.gl_number = g.gl_number AND l.currency = g.currency
)
SELECT g_gl AS gl_number, g_ccy AS currency, g_src AS source,
    CAST(coalesce(sum(dc_amount) FILTER (WHERE own AND matching_status = 'MATCHED' AND carry_forward = 'N'), 0) AS DECIMAL(28,2)) AS matched_dc_amount,
    CAST(count(*) FILTER (WHERE own AND matching_status = 'MATCHED' AND carry_forward = 'N') AS BIGINT) AS matched_dc_count,
    CAST(coalesce(sum(dc_amount) FILTER (WHERE own AND matching_status = 'UNMATCHED' AND carry_forward = 'N'), 0) AS DECIMAL(28,2)) AS unmatched_dc_amount,
    CAST(count(*) FILTER (WHERE own AND matching_status = 'UNMATCHED' AND carry_forward = 'N') AS BIGINT) AS unmatched_dc_count,
    CAST(coalesce(sum(total_debit) FILTER (WHERE own AND matching_status = 'MATCHED' AND carry_forward = 'N'), 0) AS DECIMAL(28,2)) AS debit_matched_amount,
    CAST(count(*) FILTER (WHERE own AND matching_status = 'MATCHED' AND carry_forward = 'N' AND total_debit > 0) AS BIGINT) AS debit_matched_count,
    CAST(coalesce(sum(total_debit) FILTER (WHERE own AND matching_status = 'UNMATCHED' AND carry_forward = 'N'), 0) AS DECIMAL(28,2)) AS debit_unmatched_amount,
    CAST(count(*) FILTER (WHERE own AND matching_status = 'UNMATCHED' AND carry_forward = 'N' AND total_debit > 0) AS BIGINT) AS debit_unmatched_count,
    CAST(coalesce(sum(total_credit) FILTER (WHERE own AND matching_status = 'MATCHED' AND carry_forward = 'N'), 0) AS DECIMAL(28,2)) AS credit_matched_amount,
    CAST(count(*) FILTER (WHERE own AND matching_status = 'MATCHED' AND carry_forward = 'N' AND total_credit > 0) AS BIGINT) AS credit_matched_count,
    CAST(coalesce(sum(total_credit) FILTER (WHERE own AND matching_status = 'UNMATCHED' AND carry_forward = 'N'), 0) AS DECIMAL(28,2)) AS credit_unmatched_amount,
    CAST(count(*) FILTER (WHERE own AND matching_status = 'UNMATCHED' AND carry_forward = 'N' AND total_credit > 0) AS BIGINT) AS credit_unmatched_count,
    CAST(coalesce(sum(dc_amount) FILTER (WHERE rev), 0) AS DECIMAL(28,2)) AS reversal_amount,
    CAST(count(*) FILTER (WHERE rev) AS BIGINT) AS reversal_count,
    CAST(coalesce(sum(total_debit) FILTER (WHERE rev), 0) AS DECIMAL(28,2)) AS debit_reversal_amount,
    CAST(count(*) FILTER (WHERE rev AND total_debit > 0) AS BIGINT) AS debit_reversal_count,
    CAST(coalesce(sum(total_credit) FILTER (WHERE rev), 0) AS DECIMAL(28,2)) AS credit_reversal_amount,
    CAST(count(*) FILTER (WHERE rev AND total_credit > 0) AS BIGINT) AS credit_reversal_count,
    CAST(coalesce(sum(dc_amount) FILTER (WHERE own AND matching_status = 'MATCHED' AND carry_forward = 'Y'), 0) AS DECIMAL(28,2)) AS carry_forward_matched_amount,
    CAST(count(*) FILTER (WHERE own AND matching_status = 'MATCHED' AND carry_forward = 'Y') AS BIGINT) AS carry_forward_matched_count,
    CAST(coalesce(sum(dc_amount) FILTER (WHERE own AND matching_status = 'UNMATCHED' AND carry_forward = 'Y'), 0) AS DECIMAL(28,2)) AS carry_forward_unmatched_amount,
    CAST(count(*) FILTER (WHERE own AND matching_status = 'UNMATCHED' AND carry_forward = 'Y') AS BIGINT) AS carry_forward_unmatched_count
FROM j
GROUP BY g_gl, g_ccy, g_src

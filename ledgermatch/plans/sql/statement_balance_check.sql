WITH one AS (
    SELECT DISTINCT feed_file_name, line_no, nostro_account, closing_balance_date AS statement_date,
       CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(TRY_CAST(trim(amount) AS DOUBLE) AS DECIMAL(22,4)) END AS amount,
       CASE WHEN regexp_full_match(trim(opening_balance), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(TRY_CAST(trim(opening_balance) AS DOUBLE) AS DECIMAL(22,4)) END AS opened,
       CASE WHEN regexp_full_match(trim(closing_balance), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(TRY_CAST(trim(closing_balance) AS DOUBLE) AS DECIMAL(22,4)) END AS closed
    FROM swift_lines
),
s AS (
    SELECT feed_file_name, nostro_account, statement_date,
           CASE WHEN bool_and(opened IS NOT NULL) AND count(DISTINCT opened) = 1 THEN any_value(opened) END AS opened,
           CASE WHEN bool_and(closed IS NOT NULL) AND count(DISTINCT closed) = 1 THEN any_value(closed) END AS closed,
           coalesce(sum(amount), 0) AS total, count(*) AS n, count(*) FILTER (WHERE amount IS NULL) AS unread
    FROM one GROUP BY ALL
)
SELECT feed_file_name, nostro_account, statement_date, opened, total, closed, opened + total - closed AS difference, n, unread,
       CASE WHEN opened IS NULL OR closed IS NULL OR unread > 0 THEN 'incomplete'
            WHEN opened + total = closed THEN 'balanced' ELSE 'unbalanced' END AS status
FROM s

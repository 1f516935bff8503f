-- Both feeds in one line shape, with readable amounts and value dates.
SELECT side, feed_file_name, line_no, account_key, reference_1, reference_2, amount_text, value_date_text,
       currency, loaded_at,
       CASE WHEN regexp_full_match(trim(amount_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(TRY_CAST(trim(amount_text) AS DOUBLE) AS DECIMAL(22,4)) END AS amount,
       (amount_text IS NOT NULL AND trim(amount_text) <> ''
        AND NOT regexp_full_match(trim(amount_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS bad_amount,
       (amount_text IS NULL OR trim(amount_text) = '') AS missing_amount,
       CASE WHEN regexp_full_match(value_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(value_date_text, '%Y-%m-%d') AS DATE)
            WHEN side = 'NOSTRO_GL' AND regexp_full_match(value_date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(value_date_text, '%d/%m/%Y') AS DATE)
            WHEN side = 'NOSTRO_SWIFT' AND regexp_full_match(value_date_text, '[0-9]{6}')
                 THEN CAST(try_strptime('20' || value_date_text, '%Y%m%d') AS DATE) END AS value_date
FROM (
    SELECT 'NOSTRO_GL' AS side, feed_file_name, line_no, entity_id AS account_key, trans_num AS reference_1,
           external_tx_num AS reference_2, cash_amt AS amount_text, val_settle_date AS value_date_text,
           entity_currency AS currency, loaded_at
    FROM gl_entries
    UNION ALL
    SELECT 'NOSTRO_SWIFT', feed_file_name, line_no, nostro_account, transation_reference,
           institution_reference, amount, value_date, opening_balance_currency, loaded_at
    FROM swift_lines
) t

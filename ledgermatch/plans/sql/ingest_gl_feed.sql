-- uses: distinct_lines
SELECT d.feed_file_name, d.line_no, g.entity_id, g.entity_currency, d.value_date, g.trans_num,
       g.external_tx_num, d.amount, d.loaded_at
FROM distinct_lines d
JOIN (SELECT DISTINCT feed_file_name, line_no, entity_id, entity_currency, trans_num, external_tx_num
      FROM gl_entries) g USING (feed_file_name, line_no)
WHERE d.side = 'NOSTRO_GL' AND NOT d.bad_amount

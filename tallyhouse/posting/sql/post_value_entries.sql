-- uses: unposted_movements
SELECT place + (SELECT coalesce(max(value_entry_no), 0) FROM value_entry) AS value_entry_no, entry_no, entry_type,
       source_entity_id, posting_date, cost AS cost_amount_actual, round(sales, 2) AS sales_amount_actual,
       round(discount, 2) AS discount_amount, COLUMNS('^document_')
FROM unposted_movements

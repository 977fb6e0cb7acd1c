SELECT DISTINCT value_entry_id, document_no, document_line_no, sales_amount_actual, cost_amount_actual
FROM value_entry WHERE entry_type = 'sale' AND NOT (sales_amount_actual > 0 AND cost_amount_actual >= 0)

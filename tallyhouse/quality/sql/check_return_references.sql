SELECT *, if(original_quantity IS NULL, 'missing_original', 'quantity_above_original') AS problem
FROM (
    SELECT DISTINCT sales_credit_memo_line_id, original_invoice_no, original_invoice_line_no, return_quantity,
           (SELECT max(quantity) FROM sales_invoice_line l JOIN sales_invoice_header USING (sales_invoice_id)
            WHERE invoice_no = original_invoice_no AND l.line_no = original_invoice_line_no) AS original_quantity
    FROM sales_credit_memo_line
)
WHERE (return_quantity <= original_quantity) IS NOT TRUE

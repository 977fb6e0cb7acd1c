WITH lines AS (SELECT DISTINCT * FROM sales_invoice_line)
SELECT *, stated_amount - computed_amount AS difference
FROM (
    SELECT 'sales_invoice_header_line_reconciliation' AS check_name, sales_invoice_id AS record_id,
           total_net_amount AS stated_amount, coalesce(sum(net_line_amount), 0) AS computed_amount
    FROM sales_invoice_header LEFT JOIN lines USING (sales_invoice_id) GROUP BY ALL
    UNION ALL
    SELECT 'credit_memo_header_line_reconciliation', sales_credit_memo_id, max(total_net_amount), sum(net_credit_amount)
    FROM (SELECT DISTINCT * FROM sales_credit_memo_line) GROUP BY ALL
    UNION ALL
    SELECT 'sales_invoice_line_amount_formula', sales_invoice_line_id, net_line_amount,
           gross_line_amount - discount_amount
    FROM lines
)
WHERE abs(difference) > 0.02

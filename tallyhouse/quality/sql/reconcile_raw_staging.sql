-- uses: stg_sales_document_line
WITH raw_lines AS (
    SELECT 'invoice', sales_invoice_line_id, net_line_amount AS net FROM sales_invoice_line
    UNION SELECT 'credit', sales_credit_memo_line_id, -net_credit_amount FROM sales_credit_memo_line
), checks(check_name, actual, expected, has_evidence) AS (
    SELECT 'staging_sales_document_line_count', count(), (SELECT count() FROM raw_lines), true
    FROM stg_sales_document_line
    UNION ALL
    SELECT 'staging_net_sales_sign_convention', coalesce(sum(net_sales_signed), 0),
           (SELECT coalesce(sum(net), 0) FROM raw_lines), true
    FROM stg_sales_document_line
    UNION ALL
    SELECT 'inventory_balance_complete_product_warehouse_grid', count(),
           (SELECT count() FROM erp_product) * (SELECT count() FROM master_record WHERE entity = 'warehouse'), true
    FROM inventory_balance
    UNION ALL
    SELECT 'credit_memo_staging_signs', count() FILTER (quantity_signed >= 0 OR net_sales_signed >= 0), 0, count() > 0
    FROM stg_sales_document_line WHERE document_type = 'credit_memo'
)
SELECT check_name, actual, expected, actual - expected AS difference, has_evidence AND abs(difference) <= 0.02 AS passed
FROM checks

-- uses: labelled_sales
SELECT document_type, line_id,
       CASE WHEN (customer_id IN (SELECT customer_id FROM dim_customer)) IS NOT TRUE THEN 'customer'
            WHEN (product_id IN (SELECT product_id FROM dim_product)) IS NOT TRUE THEN 'product'
            WHEN (warehouse_id IN (SELECT warehouse_id FROM dim_warehouse)) IS NOT TRUE THEN 'warehouse'
            ELSE 'salesperson' END AS reason,
       net_sales_signed
FROM stg_sales_document_line ANTI JOIN labelled_sales USING (document_type, line_id)
UNION
SELECT 'invoice', sales_invoice_line_id, 'header', net_line_amount
FROM sales_invoice_line ANTI JOIN sales_invoice_header USING (sales_invoice_id)

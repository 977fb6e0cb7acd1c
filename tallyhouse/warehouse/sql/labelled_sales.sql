-- uses: stg_sales_document_line, dim_customer, dim_product, dim_warehouse, dim_salesperson
-- The sales fact with the attributes of its dimensions and short names for its figures.
SELECT s.*, customer_key, customer_name, customer_group, product_key, product_name, product_category_id,
       category_code, category_name, warehouse_key, warehouse_name, salesperson_key, display_name AS salesperson_name,
       net_sales_signed AS net, gross_sales_signed AS gross, discount_signed AS discount, quantity_signed AS units,
       if(document_type = 'invoice', net_sales_signed, 0) AS billed,
       if(document_type = 'invoice', 0, -net_sales_signed) AS credited,
       (SELECT coalesce(sum(cost_amount_actual), 0) FROM (SELECT DISTINCT * FROM value_entry) v
        WHERE (v.document_type, v.document_no, v.document_line_no)
            = ('sales_' || s.document_type, s.document_no, s.line_no))::DECIMAL(18, 4) AS cost
FROM stg_sales_document_line s
JOIN dim_customer USING (customer_id) JOIN dim_product USING (product_id)
JOIN dim_warehouse USING (warehouse_id) JOIN dim_salesperson USING (salesperson_id)

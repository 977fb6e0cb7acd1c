-- uses: stg_sales_order_line, dim_customer, dim_product, dim_warehouse, dim_salesperson
-- The order fact with the attributes of its dimensions.
SELECT o.*, customer_key, customer_name, customer_group, product_key, category_name, warehouse_key, warehouse_name,
       salesperson_key, display_name AS salesperson_name
FROM stg_sales_order_line o
JOIN dim_customer USING (customer_id) JOIN dim_product USING (product_id)
JOIN dim_warehouse USING (warehouse_id) JOIN dim_salesperson USING (salesperson_id)

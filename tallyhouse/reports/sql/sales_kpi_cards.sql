-- uses: period_totals
SELECT if(level = 0, 'all', grain) AS slicer,
       coalesce(customer_group, category_name, warehouse_name, salesperson_name) AS selection,
       net_sales, sales_growth, units_sold, order_count, average_order_value, active_customers
FROM period_totals WHERE level = 0 OR has_rows AND grain IN ('customer_group', 'category', 'warehouse', 'salesperson')

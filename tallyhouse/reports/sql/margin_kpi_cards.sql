-- uses: period_totals
SELECT if(level = 0, 'all', grain) AS slicer,
       coalesce(customer_group, category_name, warehouse_name, salesperson_name) AS selection,
       gross_profit, gross_margin, discount_value, discount_rate, return_value, return_rate
FROM period_totals WHERE level = 0 OR has_sales AND grain IN ('customer_group', 'category', 'warehouse', 'salesperson')

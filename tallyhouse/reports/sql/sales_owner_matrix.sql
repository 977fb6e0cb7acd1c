-- uses: period_totals
SELECT level, salesperson_name, customer_group, customer_name, net_sales, sales_growth, units_sold, order_count,
       average_order_value, gross_margin
FROM period_totals WHERE has_rows AND (level = 0 OR grain LIKE 'salesperson%')

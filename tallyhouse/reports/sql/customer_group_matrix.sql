-- uses: period_totals
SELECT level, customer_group, customer_name, net_sales, sales_growth, gross_profit, gross_margin, discount_rate,
       return_rate
FROM period_totals WHERE has_sales AND (level = 0 OR grain LIKE 'customer_group%')

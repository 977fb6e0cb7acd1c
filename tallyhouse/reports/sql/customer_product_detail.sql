-- uses: period_totals
SELECT customer_name, product_name, net_sales, units_sold, gross_profit, gross_margin
FROM period_totals WHERE has_sales AND grain = 'customer product'

-- uses: period_totals
SELECT level, category_name, product_name, net_sales, gross_profit, gross_margin, discount_rate, return_rate
FROM period_totals WHERE has_sales AND grain IN ('', 'category', 'category product')

-- uses: period_totals
SELECT product_name, net_sales, gross_profit, gross_margin FROM period_totals WHERE has_sales AND grain = 'product'

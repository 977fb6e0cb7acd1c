-- uses: period_totals
SELECT row_number() OVER (ORDER BY -gross_profit, product_name) AS rank, product_name, gross_profit, net_sales
FROM period_totals WHERE has_sales AND grain = 'product' QUALIFY rank <= 10

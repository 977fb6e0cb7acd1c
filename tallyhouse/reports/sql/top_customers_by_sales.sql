-- uses: period_totals
SELECT row_number() OVER (ORDER BY -net_sales, customer_name) AS rank, customer_name, net_sales, gross_profit
FROM period_totals WHERE has_sales AND grain = 'customer' QUALIFY rank <= 10

-- uses: period_totals
SELECT customer_name, net_sales, gross_profit, gross_margin,
       (SELECT gross_margin FROM period_totals WHERE level = 0) AS overall_gross_margin
FROM period_totals WHERE has_sales AND grain = 'customer'

-- uses: period_totals
SELECT category_name, if(grain = 'category customer', 'top_customers', 'top_products') AS visual,
       row_number() OVER (
           PARTITION BY category_name, grain
           ORDER BY -if(grain = 'category customer', net_sales, gross_profit), customer_name, product_name
       ) AS rank,
       coalesce(customer_name, product_name) AS label, net_sales, gross_profit
FROM period_totals WHERE has_sales AND grain IN ('category customer', 'category product') QUALIFY rank <= 10

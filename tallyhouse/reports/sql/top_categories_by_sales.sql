-- uses: period_totals
SELECT row_number() OVER (ORDER BY -net_sales, category_name) AS rank, category_name, net_sales
FROM period_totals WHERE has_sales AND grain = 'category' QUALIFY rank <= 10

-- uses: period_totals
SELECT category_name, discount_value, return_value, row_number() OVER (ORDER BY -discount_value, category_name) AS rank
FROM period_totals WHERE has_sales AND grain = 'category'

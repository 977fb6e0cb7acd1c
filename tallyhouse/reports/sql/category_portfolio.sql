-- uses: period_totals, inventory_kpi_cards
SELECT category_name, coalesce(net_sales, 0) AS net_sales, gross_margin, coalesce(inventory_value, 0) AS inventory_value
FROM (FROM period_totals WHERE has_sales AND grain = 'category')
FULL JOIN (FROM inventory_kpi_cards WHERE grain = 'category') USING (category_name)

-- uses: inventory_kpi_cards
SELECT category_name, stock_coverage_days, inventory_turnover, inventory_value FROM inventory_kpi_cards
WHERE grain = 'category'

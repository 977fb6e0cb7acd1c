-- uses: inventory_kpi_cards
SELECT category_name, inventory_value, excess_inventory_value,
       row_number() OVER (ORDER BY -inventory_value, category_name) AS rank
FROM inventory_kpi_cards WHERE grain = 'category'

-- uses: inventory_kpi_cards
SELECT category_name, excess_inventory_value, inventory_value,
       row_number() OVER (ORDER BY -excess_inventory_value, category_name) AS rank
FROM inventory_kpi_cards WHERE grain = 'category'

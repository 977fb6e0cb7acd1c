-- uses: dim_product, dim_warehouse
SELECT row_number() OVER (ORDER BY product_key, warehouse_key, inventory_balance_id) AS inventory_snapshot_fact_key,
       strftime(snapshot_date, '%Y%m%d')::INTEGER AS date_key, product_key, warehouse_key, COLUMNS('_quantity$'),
       standard_unit_cost AS unit_cost_at_snapshot,
       round(on_hand_quantity::DECIMAL(38, 4) * standard_unit_cost, 4) AS inventory_value_standard_cost
FROM inventory_balance JOIN dim_product USING (product_id) JOIN dim_warehouse USING (warehouse_id)

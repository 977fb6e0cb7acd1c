-- uses: inventory_risk_detail
SELECT product_name, warehouse_name,
       sum(on_hand_quantity) / nullif(sum(average_daily_units_90d), 0) AS stock_coverage_days,
       sum(inventory_value) AS inventory_value, sum(excess_inventory_value) AS excess_inventory_value
FROM inventory_risk_detail GROUP BY ALL

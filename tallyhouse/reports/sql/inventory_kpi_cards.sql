-- uses: inventory_risk_detail
SELECT ['category_warehouse', 'category', 'warehouse', 'all'][grouping(category_name, warehouse_name) + 1] AS grain,
       category_name, warehouse_name, sum(inventory_value) AS inventory_value,
       coalesce(sum(cost), 0) / nullif(sum(inventory_value), 0) AS inventory_turnover,
       sum(on_hand_quantity) / nullif(sum(average_daily_units_90d), 0) AS stock_coverage_days,
       sum(if(slow_moving_flag, inventory_value, 0)) AS slow_moving_inventory_value,
       sum(excess_inventory_value) AS excess_inventory_value,
       count(DISTINCT product_id) FILTER (stockout_risk_flag) AS stockout_risk_sku_count
FROM (FROM inventory_risk_detail UNION ALL BY NAME SELECT category_name, warehouse_name, cost FROM trailing_year_sales)
GROUP BY CUBE (category_name, warehouse_name) HAVING count(product_id) > 0

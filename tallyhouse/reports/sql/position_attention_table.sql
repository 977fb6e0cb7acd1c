-- uses: inventory_risk_detail
SELECT category_name, product_name, warehouse_name, sum(inventory_value) AS inventory_value,
       sum(on_hand_quantity) / nullif(sum(average_daily_units_90d), 0) AS stock_coverage_days,
       sum(excess_inventory_value) AS excess_inventory_value,
       count(DISTINCT product_id) FILTER (stockout_risk_flag) AS stockout_risk_sku_count,
       sum(available_quantity) AS available_quantity, sum(open_order_quantity) AS open_order_quantity,
       min(days_since_last_positive_sale) AS days_since_last_positive_sale,
       max(slow_moving_flag) AS slow_moving_flag, max(stockout_risk_flag) AS stockout_risk_flag
FROM inventory_risk_detail GROUP BY ALL

-- uses: inventory_risk_detail
-- The stock measures by category (grain 1), by warehouse (2) and in total (3).
SELECT grouping(category_code, warehouse_id) AS grain, category_code, min(category_name) AS category_name,
       warehouse_id, warehouse_code, warehouse_name, warehouse_region,
       coalesce(sum(inventory_value), 0) AS inventory_value, sum(trailing_365d_cogs) AS trailing_365d_cogs,
       sum(trailing_365d_cogs) / nullif(sum(inventory_value), 0) AS inventory_turnover,
       sum(on_hand_quantity) AS on_hand_quantity, sum(average_daily_units_90d) AS average_daily_units_90d,
       sum(on_hand_quantity) / nullif(sum(average_daily_units_90d), 0) AS stock_coverage_days,
       coalesce(sum(inventory_value) FILTER (slow_moving_flag), 0) AS slow_moving_inventory_value,
       coalesce(sum(excess_inventory_value), 0) AS excess_inventory_value,
       count(DISTINCT product_id) FILTER (stockout_risk_flag) AS stockout_risk_sku_count,
       count(DISTINCT product_id) AS product_count, count() FILTER (slow_moving_flag) AS slow_moving_position_count,
       count() FILTER (excess_inventory_value > 0) AS excess_position_count,
       count() FILTER (stockout_risk_flag) AS stockout_risk_position_count
FROM inventory_risk_detail
GROUP BY GROUPING SETS (
    (category_code), (warehouse_id, warehouse_code, warehouse_name, warehouse_region), ()
)

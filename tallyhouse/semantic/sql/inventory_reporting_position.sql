-- uses: inventory_position, trailing_year_sales
SELECT snapshot_date, product_id, product_no, product_name, category_code, category_name, warehouse_id, warehouse_code,
       warehouse_name, region AS warehouse_region, p.* EXCLUDE (snapshot_date, product_key, warehouse_key),
       coalesce(cost, 0) AS trailing_365d_cogs,
       coalesce(cost, 0) / nullif(positive_inventory_value, 0) AS position_inventory_turnover,
       len([f FOR f IN [slow_moving_flag, excess_inventory_value_60d > 0, stockout_risk_flag] IF f])
           AS risk_signal_count
FROM inventory_position p JOIN dim_product USING (product_key) JOIN dim_warehouse USING (warehouse_key)
LEFT JOIN (SELECT product_key, warehouse_key, sum(cost) AS cost FROM trailing_year_sales GROUP BY ALL)
    USING (product_key, warehouse_key)

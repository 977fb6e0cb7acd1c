-- uses: dim_date, fact_sales, fact_sales_order, fact_inventory_movement, fact_inventory_snapshot
SELECT 'dim_date' AS table_name, count() AS row_count, min(date_key) AS first_key, max(date_key) AS last_key,
       NULL AS quantity_total, NULL AS amount_total
FROM dim_date
UNION ALL SELECT 'dim_customer', count(), min(#1), max(#1), NULL, NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(), min(#1), max(#1), NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_warehouse', count(), min(#1), max(#1), NULL, NULL FROM dim_warehouse
UNION ALL SELECT 'dim_salesperson', count(), min(#1), max(#1), NULL, NULL FROM dim_salesperson
UNION ALL SELECT 'fact_sales', count(), min(#1), max(#1), coalesce(sum(quantity_signed), 0),
                 coalesce(sum(net_sales_signed), 0) FROM fact_sales
UNION ALL SELECT 'fact_sales_order', count(), min(#1), max(#1), coalesce(sum(outstanding_quantity), 0),
                 coalesce(sum(net_order_amount), 0) FROM fact_sales_order
UNION ALL SELECT 'fact_inventory_movement', count(), min(#1), max(#1), coalesce(sum(quantity_signed), 0),
                 coalesce(sum(inventory_value_movement_signed), 0) FROM fact_inventory_movement
UNION ALL SELECT 'fact_inventory_snapshot', count(), min(#1), max(#1), coalesce(sum(on_hand_quantity), 0),
                 coalesce(sum(inventory_value_standard_cost), 0) FROM fact_inventory_snapshot

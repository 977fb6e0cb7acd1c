-- uses: fact_inventory_movement
WITH running AS (
    SELECT *, date_key // 100 AS month_no, sum(quantity_signed) OVER so_far AS quantity_so_far,
           sum(inventory_value_movement_signed) OVER so_far AS value_so_far
    FROM fact_inventory_movement WINDOW so_far AS (PARTITION BY product_key, warehouse_key ORDER BY date_key // 100)
)
SELECT product_id, warehouse_id, printf('%04d-%02d', month_no // 100, month_no % 100) AS year_month,
       max(quantity_so_far) - sum(quantity_signed) AS opening_quantity,
       sum(if(quantity_signed > 0, quantity_signed, 0)) AS inbound_quantity,
       sum(if(quantity_signed < 0, -quantity_signed, 0)) AS outbound_quantity, max(quantity_so_far) AS closing_quantity,
       sum(inventory_value_movement_signed) AS value_movement, max(value_so_far) AS closing_value
FROM running JOIN dim_product USING (product_key) JOIN dim_warehouse USING (warehouse_key) GROUP BY ALL

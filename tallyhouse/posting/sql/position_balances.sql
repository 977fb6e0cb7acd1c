SELECT product_id, warehouse_id, coalesce(held, 0) AS on_hand_quantity, coalesce(promised, 0) AS reserved_quantity,
       coalesce(held, 0) - coalesce(promised, 0) AS available_quantity
FROM (
    SELECT product_id, warehouse_id, sum(quantity) AS held
    FROM (SELECT DISTINCT * FROM inventory_ledger_entry) GROUP BY ALL
)
FULL JOIN (SELECT product_id, warehouse_id, sum(outstanding_quantity) AS promised FROM sales_order_line GROUP BY ALL)
    USING (product_id, warehouse_id)
WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL

-- uses: stg_inventory_movement, dim_product, dim_warehouse
SELECT row_number() OVER (ORDER BY entry_no, inventory_ledger_entry_id) AS inventory_movement_fact_key,
       strftime(posting_date, '%Y%m%d')::INTEGER AS date_key, product_key, warehouse_key,
       e.* EXCLUDE (product_id, warehouse_id, posting_date, quantity_signed, remaining_quantity), quantity_signed,
       coalesce(cost, 0) AS actual_cost_amount,
       abs(coalesce(cost, 0)) * coalesce(direction, (entry_type = 'sales_return' AND quantity_signed > 0)::INTEGER)
           AS inventory_value_movement_signed
FROM stg_inventory_movement e JOIN dim_product USING (product_id) JOIN dim_warehouse USING (warehouse_id)
LEFT JOIN (
    SELECT inventory_ledger_entry_id, sum(cost_amount_actual) AS cost FROM (SELECT DISTINCT * FROM value_entry)
    GROUP BY ALL
) USING (inventory_ledger_entry_id)
LEFT JOIN (
    VALUES ('purchase_receipt', 1), ('positive_adjustment', 1), ('transfer_in', 1),
           ('sale', -1), ('negative_adjustment', -1), ('transfer_out', -1)
) directions(entry_type, direction) USING (entry_type)

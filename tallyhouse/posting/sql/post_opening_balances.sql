SELECT row_number() OVER (ORDER BY product_id, warehouse_id, inventory_balance_id) AS entry_no, product_id,
       warehouse_id, snapshot_date AS posting_date, 'positive_adjustment' AS entry_type, on_hand_quantity AS quantity,
       on_hand_quantity AS remaining_quantity, 'opening_balance' AS document_type,
       inventory_balance_id AS source_entity_id,
       round(on_hand_quantity::DECIMAL(38, 4) * standard_unit_cost, 2) AS cost_amount_actual
FROM inventory_balance JOIN erp_product USING (product_id) WHERE on_hand_quantity > 0

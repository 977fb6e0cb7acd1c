-- uses: position_balances
SELECT *, -1 - available_quantity AS adjustment_quantity,
       NOT EXISTS (FROM position_balances WHERE available_quantity <= 0) AS adjustment_needed
FROM position_balances WHERE reserved_quantity > 0
ORDER BY reserved_quantity DESC, on_hand_quantity, product_id, warehouse_id LIMIT 1

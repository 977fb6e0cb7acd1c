SELECT product_id, warehouse_id, inventory_balance_id IS NOT NULL AS has_balance, counted AS on_hand_quantity,
       ledger_quantity, counted - ledger_quantity AS difference
FROM (
    SELECT product_id, warehouse_id, inventory_balance_id, coalesce(on_hand_quantity, 0) AS counted,
           sum(if(posting_date <= coalesce(snapshot_date, (SELECT max(snapshot_date) FROM inventory_balance),
                                           DATE 'infinity'), quantity, 0)) AS ledger_quantity
    FROM inventory_balance FULL JOIN (SELECT DISTINCT * FROM inventory_ledger_entry) USING (product_id, warehouse_id)
    GROUP BY 1, 2, 3, 4
)
WHERE difference != 0
QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY -abs(difference), inventory_balance_id) = 1

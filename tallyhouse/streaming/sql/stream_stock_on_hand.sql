SELECT product_id, warehouse_id, sum(quantity) AS on_hand_quantity, count() AS entry_count,
       max(posting_date) AS last_posting_date, max(entry_no) AS last_entry_no
FROM (SELECT DISTINCT * FROM inventory_ledger_entry) GROUP BY ALL

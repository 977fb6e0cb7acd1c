SELECT transfer_pair_id, product_id, sum(if(quantity < 0, -quantity, 0)) AS sent_quantity,
       sum(if(quantity > 0, quantity, 0)) AS received_quantity, sent_quantity - received_quantity AS open_quantity,
       min(posting_date) AS first_posting_date,
       CASE WHEN received_quantity = 0 THEN 'in_transit' WHEN sent_quantity = 0 THEN 'not_sent'
            WHEN open_quantity > 0 THEN 'short' ELSE 'over' END AS status
FROM (SELECT DISTINCT * FROM inventory_ledger_entry) WHERE transfer_pair_id IS NOT NULL
GROUP BY transfer_pair_id, product_id HAVING sum(quantity) != 0

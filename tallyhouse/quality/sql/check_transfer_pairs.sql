SELECT transfer_pair_id, count() AS leg_count, count(DISTINCT product_id) AS product_count,
       max(abs(balance)) AS max_imbalance
FROM (
    SELECT *, sum(quantity) OVER (PARTITION BY transfer_pair_id, product_id) AS balance
    FROM (SELECT DISTINCT * FROM inventory_ledger_entry) WHERE transfer_pair_id IS NOT NULL
)
GROUP BY transfer_pair_id HAVING leg_count != 2 OR max_imbalance > 0

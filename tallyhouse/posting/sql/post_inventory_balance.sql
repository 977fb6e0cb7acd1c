-- uses: position_balances
SELECT 'IB-' || product_id || '-' || warehouse_id AS inventory_balance_id, product_id, warehouse_id,
       (SELECT max(posting_date) FROM inventory_ledger_entry) AS snapshot_date,
       coalesce(COLUMNS('^.*_quantity$'), 0) AS '\0'
FROM (
    SELECT product_id, unnest((SELECT list(master_id) FROM master_record WHERE entity = 'warehouse')) AS warehouse_id
    FROM erp_product
)
LEFT JOIN position_balances USING (product_id, warehouse_id)

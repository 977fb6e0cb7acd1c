SELECT DISTINCT value_entry_id, inventory_ledger_entry_id, product_id, warehouse_id, e.entry_type, quantity,
       e.posting_date AS ledger_posting_date, v.posting_date AS value_posting_date, cost_amount_actual,
       sales_amount_actual, v.posting_date - e.posting_date AS valuation_lag_days
FROM value_entry v JOIN inventory_ledger_entry e USING (inventory_ledger_entry_id)

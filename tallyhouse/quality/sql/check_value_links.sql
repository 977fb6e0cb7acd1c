SELECT inventory_ledger_entry_id,
       CASE WHEN count(entry_no) = 0 THEN 'no_ledger_entry' WHEN count(value_entry_id) = 0 THEN 'no_value_entry'
            WHEN count() > 1 THEN 'several_value_entries' END AS problem,
       count(value_entry_id) AS value_rows, coalesce(sum(cost_amount_actual), 0) AS cost_amount
FROM (SELECT DISTINCT * FROM inventory_ledger_entry)
FULL JOIN (SELECT DISTINCT * FROM value_entry) USING (inventory_ledger_entry_id)
GROUP BY 1 HAVING problem IS NOT NULL

-- uses: check_unique_keys, check_foreign_keys, check_document_amounts, check_return_references, check_transfer_pairs
-- uses: check_ledger_balance, check_value_links, check_sale_values
WITH checks(check_name, failures, has_evidence) AS (
    SELECT 'pk:' || table_name, duplicate_rows + null_rows, true FROM check_unique_keys WHERE key_kind = 'primary'
    UNION ALL SELECT 'fk:' || entity || '.' || column_name, invalid_rows, true FROM check_foreign_keys
    UNION ALL SELECT name, (SELECT count() FROM check_document_amounts WHERE check_name = name),
                     if(name LIKE 'credit%', EXISTS (FROM sales_credit_memo_line), EXISTS (FROM sales_invoice_line))
              FROM unnest(['sales_invoice_header_line_reconciliation', 'sales_invoice_line_amount_formula',
                           'credit_memo_header_line_reconciliation']) names(name)
    UNION ALL SELECT 'return_reference_integrity', count(), EXISTS (FROM sales_credit_memo_line)
              FROM check_return_references
    UNION ALL SELECT 'warehouse_transfer_reconciliation', count(),
                     EXISTS (FROM inventory_ledger_entry WHERE transfer_pair_id IS NOT NULL) FROM check_transfer_pairs
    UNION ALL SELECT 'inventory_balance_reconciliation', count(), true FROM check_ledger_balance
    UNION ALL SELECT 'value_entry_one_to_one_with_ledger', count(), true FROM check_value_links
    UNION ALL SELECT 'sale_value_and_cost_lineage', count(), EXISTS (FROM value_entry WHERE entry_type = 'sale')
              FROM check_sale_values
)
SELECT check_name, failures, failures = 0 AND has_evidence AS passed FROM checks

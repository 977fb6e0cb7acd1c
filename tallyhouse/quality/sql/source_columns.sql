-- The name and type of every column of the typed tables.
SELECT table_name, column_name, column_type FROM (
    SELECT 'master_record' AS table_name, * FROM (DESCRIBE master_record)
    UNION ALL SELECT 'erp_customer', * FROM (DESCRIBE erp_customer)
    UNION ALL SELECT 'erp_product', * FROM (DESCRIBE erp_product)
    UNION ALL SELECT 'sales_order_header', * FROM (DESCRIBE sales_order_header)
    UNION ALL SELECT 'sales_order_line', * FROM (DESCRIBE sales_order_line)
    UNION ALL SELECT 'sales_invoice_header', * FROM (DESCRIBE sales_invoice_header)
    UNION ALL SELECT 'sales_invoice_line', * FROM (DESCRIBE sales_invoice_line)
    UNION ALL SELECT 'sales_credit_memo_line', * FROM (DESCRIBE sales_credit_memo_line)
    UNION ALL SELECT 'inventory_ledger_entry', * FROM (DESCRIBE inventory_ledger_entry)
    UNION ALL SELECT 'value_entry', * FROM (DESCRIBE value_entry)
    UNION ALL SELECT 'inventory_balance', * FROM (DESCRIBE inventory_balance)
)

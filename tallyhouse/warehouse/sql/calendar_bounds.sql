SELECT min(day) FILTER (opens) AS first_date, max(day) FILTER (closes) AS last_date
FROM (
    SELECT order_date AS day, true AS opens, false AS closes FROM sales_order_header
    UNION SELECT posting_date, true, false FROM sales_invoice_header
    UNION SELECT posting_date, true, true FROM inventory_ledger_entry
    UNION SELECT promised_delivery_date, false, true FROM sales_order_line
    UNION SELECT posting_date, false, true FROM sales_credit_memo_line
    UNION SELECT snapshot_date, false, true FROM inventory_balance
)

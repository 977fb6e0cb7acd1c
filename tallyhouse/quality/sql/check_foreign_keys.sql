-- uses: source_rows, source_columns, loaded_records
-- A column refers to the ids that are called like it, apart from a prefix such as from_ or preferred_.
WITH ids AS (
    SELECT entity || '_id' AS kind, master_id AS id FROM master_record
    UNION SELECT json_keys(content)[1], content ->> json_keys(content)[1] FROM source_rows
    UNION SELECT regexp_replace(entity, '^warehouse_|_header$', '', 'g') || '_id', record_key FROM loaded_records
          WHERE entity IN ('supplier', 'purchase_receipt_header', 'warehouse_transfer_header')
), uses AS (
    SELECT table_name AS entity, column_name, content ->> column_name AS id
    FROM source_columns LEFT JOIN (SELECT DISTINCT * FROM source_rows) USING (table_name)
    WHERE regexp_full_match(column_name, '(customer|product|salesperson|product_category|warehouse|preferred_supplier'
                                         || '|sales_order|sales_invoice|inventory_ledger_entry)_id')
      AND column_name != regexp_replace(table_name, '^erp_|_header$', '') || '_id'
    UNION ALL
    SELECT entity, column_name, f[place]
    FROM (VALUES ('purchase_receipt_header', 'supplier_id', 3), ('purchase_receipt_header', 'warehouse_id', 4),
                 ('purchase_receipt_line', 'purchase_receipt_id', 2), ('purchase_receipt_line', 'product_id', 4),
                 ('warehouse_transfer_header', 'from_warehouse_id', 3),
                 ('warehouse_transfer_header', 'to_warehouse_id', 4),
                 ('warehouse_transfer_line', 'transfer_id', 2), ('warehouse_transfer_line', 'product_id', 4)
    ) fields(entity, column_name, place)
    LEFT JOIN loaded_records USING (entity)
)
SELECT entity, column_name, count(uses.id) AS checked_rows, count(uses.id) - count(ids.id) AS invalid_rows,
       invalid_rows = 0 AS passed
FROM uses LEFT JOIN ids ON ids.id = uses.id AND kind = regexp_replace(column_name, '^(from|to|preferred)_', '')
GROUP BY entity, column_name

-- uses: document_movements
SELECT *, row_number() OVER (ORDER BY turn, source_entity_id, entry_type DESC) AS place,
       place + (SELECT coalesce(max(entry_no), 0) FROM inventory_ledger_entry) AS entry_no
FROM document_movements WHERE source_entity_id NOT IN (SELECT source_entity_id FROM inventory_ledger_entry)

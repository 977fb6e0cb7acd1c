-- Every distinct export record with its fields and status. A layout has one letter per field: text, optional text,
-- integer, number, percentage, date or boolean.
WITH layouts(entity, layout) AS (
    VALUES ('supplier', 'ttttib'), ('purchase_receipt_header', 'ttttdt'), ('purchase_receipt_line', 'ttitnn'),
           ('warehouse_transfer_header', 'ttttdt'), ('warehouse_transfer_line', 'ttitn'),
           ('return_request', 'ttidntt'), ('customer', 'tttotootbd'), ('sales_order_line', 'ttioonnnnnpnndt')
), split AS (
    SELECT *, regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_formed,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)] AS fields
    FROM (SELECT DISTINCT * FROM export_record) LEFT JOIN layouts USING (entity)
), cells AS (
    SELECT record_id, unnest(fields) AS field, unnest(string_split(layout, '')) AS kind FROM split
), verdicts AS (
    SELECT record_id, bool_or(field = '' AND kind != 'o') AS has_gap,
           bool_and(CASE kind
               WHEN 'i' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
               WHEN 'n' THEN regexp_full_match(field, '-?0*[0-9]{1,14}(\.[0-9]{1,4})?')
               WHEN 'p' THEN regexp_full_match(field, '-?0*[0-9]{1,5}(\.[0-9]{1,4})?')
               WHEN 'd' THEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field >= '0001'
                             AND try_cast(field AS DATE) IS NOT NULL
               WHEN 'b' THEN field IN ('True', 'False')
               ELSE true END) AS fits
    FROM cells GROUP BY record_id
), faults AS (
    SELECT *, CASE WHEN layout IS NULL THEN 'unknown_entity'
                   WHEN well_formed IS NOT TRUE OR len(fields) != length(layout) THEN 'malformed'
                   WHEN has_gap THEN 'missing_value' WHEN NOT fits THEN 'bad_value' END AS fault
    FROM split LEFT JOIN verdicts USING (record_id)
)
SELECT record_id, entity, fields, CASE WHEN fault IS NULL THEN fields[1] END AS record_key,
       coalesce(fault, CASE row_number() OVER newest_first WHEN 1 THEN 'loaded' ELSE 'superseded' END) AS status
FROM faults
WINDOW newest_first AS (PARTITION BY entity, fault, fields[1] ORDER BY exported_at DESC, record_id DESC)

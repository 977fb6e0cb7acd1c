-- uses: labelled_sales
SELECT row_number() OVER (ORDER BY posting_date, document_no, line_no, document_type, line_id) AS sales_fact_key,
       strftime(posting_date, '%Y%m%d')::INTEGER AS date_key, customer_key, product_key, warehouse_key,
       salesperson_key, document_type AS source_document_type, document_id AS source_document_id,
       document_no AS source_document_no, line_no AS source_line_no, line_id AS source_line_id,
       COLUMNS('_signed$'), cost AS cogs_signed
FROM labelled_sales

-- uses: stg_sales_document_line
SELECT strftime(posting_date, '%Y-%m') AS year_month, warehouse_id,
       sum(if(document_type = 'invoice', net_sales_signed, 0)) AS invoice_sales,
       sum(if(document_type = 'invoice', 0, -net_sales_signed)) AS return_value, sum(net_sales_signed) AS net_sales,
       sum(discount_signed) AS discount_value, sum(quantity_signed) AS units_sold, count() AS line_count
FROM stg_sales_document_line GROUP BY ALL

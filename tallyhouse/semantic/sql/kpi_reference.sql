-- uses: kpi_reference_sales, kpi_reference_inventory
FROM kpi_reference_sales UNION ALL FROM kpi_reference_inventory

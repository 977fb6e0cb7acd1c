-- uses: executive_kpi, sales_margin_monthly, sales_margin_drivers, sales_margin_exceptions, executive_attention
-- uses: inventory_by_warehouse
SELECT 'kpi_reference' AS view_name, count() AS row_count, NULL AS sales_total, NULL AS inventory_total
FROM kpi_reference
UNION ALL SELECT 'executive_kpi', count(), NULL, NULL FROM executive_kpi
UNION ALL SELECT 'sales_margin_monthly', count(), coalesce(sum(net_sales), 0), NULL FROM sales_margin_monthly
UNION ALL SELECT 'sales_margin_drivers', count(), coalesce(sum(net_sales), 0), NULL FROM sales_margin_drivers
UNION ALL SELECT 'sales_margin_exceptions', count(), coalesce(sum(net_sales), 0), NULL FROM sales_margin_exceptions
UNION ALL SELECT 'executive_category', count(), coalesce(sum(net_sales), 0), coalesce(sum(inventory_value), 0)
          FROM executive_category
UNION ALL SELECT 'executive_attention', count(), coalesce(sum(net_sales), 0), coalesce(sum(inventory_value), 0)
          FROM executive_attention
UNION ALL SELECT 'inventory_position', count(), NULL, coalesce(sum(positive_inventory_value), 0) FROM inventory_position
UNION ALL SELECT 'inventory_risk_detail', count(), NULL, coalesce(sum(inventory_value), 0) FROM inventory_risk_detail
UNION ALL SELECT 'inventory_by_category', count(), NULL, coalesce(sum(inventory_value), 0) FROM inventory_by_category
UNION ALL SELECT 'inventory_by_warehouse', count(), NULL, coalesce(sum(inventory_value), 0) FROM inventory_by_warehouse

-- uses: kpi_reference
FROM kpi_reference
WHERE kpi_id NOT IN ('order_count', 'average_order_value', 'units_sold', 'discount_value', 'return_value',
                     'inventory_turnover', 'stock_coverage_days')

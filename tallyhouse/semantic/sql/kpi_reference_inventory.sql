-- uses: stock_totals
SELECT kpi.*
FROM (FROM stock_totals WHERE grain = 3), LATERAL (VALUES
    ('inventory_value', inventory_value::DOUBLE, 'latest_inventory_snapshot'),
    ('inventory_turnover', (SELECT coalesce(sum(cost), 0) FROM trailing_year_sales) / nullif(inventory_value, 0),
     'trailing_365d_cogs_over_current_positive_inventory_value'),
    ('stock_coverage_days', coalesce(stock_coverage_days, 0),
     'current_on_hand_over_trailing_90d_average_daily_invoice_units'),
    ('slow_moving_inventory_value', slow_moving_inventory_value, 'no_positive_invoice_units_in_trailing_90_days'),
    ('excess_inventory_value', excess_inventory_value, 'inventory_above_60_days_of_trailing_90d_average_demand'),
    ('stockout_risk_sku_count', stockout_risk_sku_count, 'distinct_products_with_open_demand_above_available_quantity')
) kpi(kpi_id, numeric_value, reference_scope)

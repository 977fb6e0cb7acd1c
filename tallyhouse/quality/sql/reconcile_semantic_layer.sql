-- uses: kpi_reference
WITH checks(check_name, actual, expected) AS (
    SELECT 'kpi_count', count()::DOUBLE, 18::DOUBLE FROM kpi_reference
    UNION ALL SELECT 'kpi_unique_ids', count() - count(DISTINCT kpi_id), 0 FROM kpi_reference
    UNION ALL SELECT 'kpi_id_set', abs(18 - count(DISTINCT kpi_id)), 0 FROM kpi_reference
    UNION ALL SELECT 'kpi_values_available', count(), 0 FROM kpi_reference WHERE isfinite(numeric_value) IS NOT TRUE
    UNION ALL SELECT 'gross_profit', numeric_value, (SELECT coalesce(sum(net - cost), 0) FROM labelled_sales)
              FROM kpi_reference WHERE kpi_id = 'gross_profit'
    UNION ALL SELECT 'inventory_position_grain', count(), (SELECT count() FROM fact_inventory_snapshot)
              FROM inventory_position
    UNION ALL SELECT 'screening_values_non_negative', count(), 0 FROM inventory_position
              WHERE list_min([positive_inventory_value, excess_inventory_value_60d, average_daily_units_90d]) < 0
    UNION ALL SELECT 'patterns_present',
                     3 - sign(count() FILTER (slow_moving_flag)) - sign(count() FILTER (stockout_risk_flag))
                       - sign(count() FILTER (excess_inventory_value_60d > 0)), 0
              FROM inventory_position
)
SELECT *, abs(actual - expected) <= 0.02 AS passed FROM checks

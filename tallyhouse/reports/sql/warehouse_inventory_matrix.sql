-- uses: inventory_kpi_cards
SELECT (grain = 'warehouse')::INTEGER AS level, warehouse_name, inventory_value, inventory_turnover,
       stock_coverage_days, stockout_risk_sku_count,
       ((stock_coverage_days - min(stock_coverage_days) OVER peers)
           / nullif(max(stock_coverage_days) OVER peers - min(stock_coverage_days) OVER peers, 0) >= 0.75) IS TRUE
           AS high_coverage_attention,
       stockout_risk_sku_count > 0 AS stockout_attention
FROM inventory_kpi_cards WHERE grain IN ('warehouse', 'all') WINDOW peers AS (PARTITION BY grain)

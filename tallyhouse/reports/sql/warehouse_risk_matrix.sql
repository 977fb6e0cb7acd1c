-- uses: inventory_kpi_cards
SELECT (grain = 'warehouse')::INTEGER AS level, warehouse_name, COLUMNS('inventory_value$'), stockout_risk_sku_count,
       excess_inventory_value > min(excess_inventory_value) OVER peers
           AND 4 * excess_inventory_value >= min(excess_inventory_value) OVER peers
               + 3 * max(excess_inventory_value) OVER peers
           AS high_excess_attention,
       stockout_risk_sku_count > 0 AS stockout_attention
FROM inventory_kpi_cards WHERE grain IN ('warehouse', 'all') WINDOW peers AS (PARTITION BY grain)

-- uses: executive_category
WITH flagged AS (
    SELECT * EXCLUDE (discount_rate_pct, return_rate_pct, excess_inventory_share),
           (round(100 * sum(gross_profit) OVER () / nullif(sum(net_sales) OVER (), 0) - gross_margin_pct, 11) > 5)
               IS TRUE AS low_margin_flag,
           inventory_value > 0 AND 4 * excess_inventory_value >= inventory_value AS excess_inventory_flag,
           stockout_risk_sku_count != 0 AS availability_risk_flag,
           50 * net_sales >= abs(sum(net_sales) OVER ()) OR 50 * inventory_value >= abs(sum(inventory_value) OVER ())
               AS material_flag
    FROM executive_category
)
SELECT *, list_sum([low_margin_flag, excess_inventory_flag, availability_risk_flag]::INTEGER[])::INTEGER
           AS attention_signal_count
FROM flagged WHERE material_flag AND attention_signal_count > 0

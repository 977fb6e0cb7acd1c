-- uses: customer_group_matrix
WITH scaled AS (
    SELECT *, (gross_margin - min(gross_margin) OVER peers)
                  / nullif(max(gross_margin) OVER peers - min(gross_margin) OVER peers, 0) AS margin_heat,
              (discount_rate - min(discount_rate) OVER peers)
                  / nullif(max(discount_rate) OVER peers - min(discount_rate) OVER peers, 0) AS discount_heat
    FROM customer_group_matrix WINDOW peers AS (PARTITION BY level)
)
SELECT level, customer_group, customer_name, sign(sales_growth) AS growth_sign, margin_heat,
       (return_rate != 0) IS TRUE AS nonzero_return_attention, (margin_heat <= 0.25) IS TRUE AS low_margin_attention,
       (discount_heat >= 0.75) IS TRUE AS high_discount_attention
FROM scaled

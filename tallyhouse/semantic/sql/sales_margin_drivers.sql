-- uses: margin_totals
SELECT * EXCLUDE (month_start),
       dense_rank() OVER (peers ORDER BY -net_sales) AS net_sales_rank,
       dense_rank() OVER (peers ORDER BY -gross_profit) AS gross_profit_rank,
       dense_rank() OVER (peers ORDER BY -discount_rate_pct) AS discount_rate_rank,
       dense_rank() OVER (peers ORDER BY -return_rate_pct) AS return_rate_rank
FROM margin_totals WHERE entity_key IS NOT NULL
WINDOW peers AS (PARTITION BY entity_type)

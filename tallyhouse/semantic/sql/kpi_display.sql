-- uses: kpi_reference
WITH styled AS (
    SELECT *, CASE WHEN kpi_id LIKE '%_pct' THEN '0.0%' WHEN kpi_id = 'inventory_turnover' THEN '0.00'
                   WHEN kpi_id = 'stock_coverage_days' THEN '0.0'
                   WHEN regexp_matches(kpi_id, '_count|customers|units') THEN '#,##0'
                   ELSE '€#,##0.00' END AS format_string,
           length(regexp_extract(format_string, '\.(0+)', 1)) AS places,
           round(numeric_value::VARCHAR::DECIMAL(32, 10) * (10 ** places)::INTEGER)::BIGINT AS scaled,
           (10 ** places)::BIGINT AS unit
    FROM kpi_reference
)
SELECT kpi_id,
       CASE WHEN regexp_matches(kpi_id, 'inventory|stock') THEN '03 Inventory'
            WHEN regexp_matches(kpi_id, '^(gross|discount|return)_') THEN '02 Margin'
            ELSE '01 Sales' END AS display_folder,
       format_string,
       if(scaled < 0, '-', '') || if(format_string LIKE '€%', '€', '')
           || if(contains(format_string, ','), format('{:,}', abs(scaled) // unit), (abs(scaled) // unit)::VARCHAR)
           || if(places > 0, '.' || (unit + abs(scaled) % unit)::VARCHAR.substr(2), '')
           || if(ends_with(format_string, '%'), '%', '') AS display_text
FROM styled

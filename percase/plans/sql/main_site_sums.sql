-- The additive measures of the weekly KPIs, for the main sites and their totals.
-- uses: weekly_sales_extract, fiscal_weeks_extract, payroll_load, main_site_factors
WITH sites AS (
    SELECT acc_year, week_start, replace(warehouse, 'SP', 'HA') AS warehouse, sales, cases,
           raw_labor_hours AS hours, raw_labor_cost AS cost, raw_labor_cost * factor AS pto_cost
    FROM weekly_sales_extract
    LEFT JOIN payroll_load USING (week_start, warehouse)
    LEFT JOIN fiscal_weeks_extract USING (week_start)
    LEFT JOIN main_site_factors USING (warehouse)
)
SELECT * FROM sites
UNION ALL
SELECT acc_year, week_start, 'TOTAL', coalesce(sum(COLUMNS('sales|cases|hours|cost')), 0)
FROM sites
WHERE acc_year IS NOT NULL
GROUP BY acc_year, week_start

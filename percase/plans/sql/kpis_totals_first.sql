-- uses: sales_grid_extract, payroll_load, weekly_goals, main_site_factors
WITH sites AS (
    SELECT week_start, warehouse, sales, cases, raw_labor_cost * factor AS pto_cost,
           raw_labor_cost AS cost, raw_labor_hours AS hours
    FROM sales_grid_extract
    LEFT JOIN payroll_load USING (week_start, warehouse)
    LEFT JOIN main_site_factors USING (warehouse)
    WHERE week_start <> DATE '2025-12-28'
), sales_totals AS (
    SELECT week_start, 'TOTAL' AS warehouse, coalesce(sum(COLUMNS('sales|cases|pto_cost')), 0)
    FROM sites
    GROUP BY week_start
), payroll_totals AS (
    SELECT week_start, coalesce(sum(COLUMNS('^raw_')), 0)
    FROM payroll_load
    WHERE warehouse <> 'TOTAL'
    GROUP BY week_start
), panel AS (
    SELECT * FROM sites
    UNION ALL SELECT * FROM sales_totals LEFT JOIN payroll_totals USING (week_start)
), exact AS (
    SELECT week_start, warehouse, sales, cases,
           sales / nullif(cases, 0) AS cost_per_case,
           hours AS raw_labor_hours,
           cases / nullif(hours, 0) AS cases_per_hr,
           cost AS raw_labor_cost,
           cost / nullif(cases, 0) AS raw_labor_cost_per_case,
           pto_cost AS labor_cost_with_pto,
           pto_cost / nullif(cases, 0) AS labor_cost_with_pto_per_case,
           pto_cost * 1.45 AS loaded_labor_cost,
           loaded_labor_cost / nullif(cases, 0) AS loaded_labor_cost_per_case,
           COLUMNS('_goal$')
    FROM panel
    LEFT JOIN weekly_goals USING (week_start, warehouse)
)
SELECT week_start, warehouse, round_even(COLUMNS(* EXCLUDE (week_start, warehouse)) * 1e6, 0) / 1e6
FROM exact

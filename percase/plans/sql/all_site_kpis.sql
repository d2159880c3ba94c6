-- uses: site_week_sums, payroll_load
SELECT week_start, warehouse, sales, cases, raw_labor_cost, raw_labor_hours,
       round_even(raw_labor_cost / nullif(cases, 0) * 1e6, 0) / 1e6 AS raw_labor_cost_per_case,
       round_even(cases / nullif(raw_labor_hours, 0) * 1e6, 0) / 1e6 AS cases_per_hr
FROM site_week_sums
LEFT JOIN payroll_load USING (week_start, warehouse)

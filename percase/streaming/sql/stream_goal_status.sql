-- uses: site_week_sums, payroll_load, weekly_goals
SELECT week_start, warehouse, cases, raw_labor_cost,
       round_even(raw_labor_cost / nullif(cases, 0) * 1e6, 0) / 1e6 AS raw_labor_cost_per_case,
       raw_labor_cost_per_case_goal,
       CASE raw_labor_cost_per_case > raw_labor_cost_per_case_goal
           WHEN true THEN 'over' WHEN false THEN 'met' END AS raw_status
FROM site_week_sums
JOIN payroll_load USING (week_start, warehouse)
LEFT JOIN weekly_goals USING (week_start, warehouse)

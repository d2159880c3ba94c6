-- uses: all_site_kpis, fiscal_weeks_extract, weekly_goals, goals_load
WITH years AS (
    SELECT acc_year, warehouse, sum(cases) AS cases,
           coalesce(sum(raw_labor_cost), 0) AS raw_labor_cost,
           sum(cases * raw_labor_cost_per_case_goal)
               / nullif(sum(cases) FILTER (raw_labor_cost_per_case_goal IS NOT NULL), 0)
               AS weighted_goal
    FROM all_site_kpis
    JOIN fiscal_weeks_extract USING (week_start)
    LEFT JOIN weekly_goals USING (week_start, warehouse)
    GROUP BY acc_year, warehouse
)
SELECT acc_year, years.warehouse, cases, raw_labor_cost,
       round_even(raw_labor_cost / nullif(cases, 0) * 1e6, 0) / 1e6 AS raw_labor_cost_per_case,
       raw_labor_cost_per_case_goal AS year_goal,
       weighted_goal,
       CASE raw_labor_cost_per_case > year_goal WHEN true THEN 'over' WHEN false THEN 'met' END
           AS year_status
FROM years
LEFT JOIN goals_load g ON g.warehouse = years.warehouse AND period_label = acc_year::VARCHAR

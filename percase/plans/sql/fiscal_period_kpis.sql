-- uses: all_site_kpis, fiscal_weeks_extract, weekly_goals
WITH weeks AS (
    SELECT acc_year, warehouse, cases, raw_labor_cost AS cost, raw_labor_cost_per_case_goal AS goal,
           least(acc_week_number, 52) - 1 AS weeks_before,
           weeks_before // 13 + 1 AS quarter_no,
           3 * (weeks_before // 13) + least(weeks_before % 13 // 4, 2) + 1 AS period_no,
           CASE WHEN raw_labor_cost IS NOT NULL THEN cases END AS costed
    FROM all_site_kpis
    JOIN fiscal_weeks_extract USING (week_start)
    LEFT JOIN weekly_goals USING (week_start, warehouse)
), spans AS (
    SELECT acc_year, warehouse, quarter_no, period_no, count(*) AS week_count, sum(cases) AS cases,
           coalesce(sum(costed), 0) AS costed_cases,
           coalesce(sum(cost), 0) AS raw_labor_cost,
           round_even(sum(cost) / nullif(sum(costed), 0) * 1e6, 0) / 1e6 AS raw_labor_cost_per_case,
           round_even(
               sum(costed * goal) / nullif(sum(costed) FILTER (goal IS NOT NULL), 0) * 1e6, 0
           ) / 1e6 AS raw_labor_cost_per_case_goal
    FROM weeks
    GROUP BY acc_year, warehouse, quarter_no, ROLLUP (period_no)
)
SELECT *,
       CASE raw_labor_cost_per_case > raw_labor_cost_per_case_goal
           WHEN true THEN 'over' WHEN false THEN 'met' END AS raw_status
FROM spans

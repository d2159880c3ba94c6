-- uses: weekly_kpis, planned_goals, prior_year_goals
WITH goals AS (
    SELECT week_start, warehouse, COLUMNS('_goal$') FROM planned_goals
    UNION ALL SELECT week_start, warehouse, COLUMNS('_goal$') FROM prior_year_goals
), weeks AS (
    SELECT acc_year, warehouse, 'WEEK' AS row_type, * EXCLUDE (acc_year, warehouse)
    FROM weekly_kpis
    LEFT JOIN goals USING (week_start, warehouse)
    WHERE acc_year IS NOT NULL
), sums AS (
    SELECT acc_year, warehouse, 'YTD' AS row_type,
           coalesce(sum(COLUMNS('(cases|sales|hours|cost|pto)$')), 0),
           sum(all_cases * COLUMNS('_goal$'))
               / nullif(sum(if(COLUMNS('_goal$') IS NULL, 0, all_cases)), 0)
    FROM weeks
    GROUP BY acc_year, warehouse
), report AS (
    SELECT * FROM weeks
    UNION ALL BY NAME
    SELECT *,
           sales / nullif(all_cases, 0) AS sales_per_case,
           all_cases / nullif(raw_labor_hours, 0) AS cases_per_hr,
           raw_labor_cost / nullif(all_cases, 0) AS raw_labor_cost_per_case,
           labor_cost_with_pto / nullif(all_cases, 0) AS labor_cost_with_pto_per_case,
           loaded_labor_cost / nullif(all_cases, 0) AS loaded_labor_cost_per_case
    FROM sums
)
SELECT *,
       CASE raw_labor_cost_per_case > raw_labor_cost_per_case_goal
           WHEN true THEN 'over' WHEN false THEN 'met' END AS raw_status,
       CASE labor_cost_with_pto_per_case > labor_cost_with_pto_per_case_goal
           WHEN true THEN 'over' WHEN false THEN 'met' END AS pto_status,
       CASE loaded_labor_cost_per_case > loaded_labor_cost_per_case_goal
           WHEN true THEN 'over' WHEN false THEN 'met' END AS loaded_status
FROM report

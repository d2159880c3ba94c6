-- uses: kpis_totals_first
WITH budgets AS (
    SELECT week_start, coalesce(sum(cases * COLUMNS('_goal$')), 0)
    FROM kpis_totals_first
    WHERE warehouse <> 'TOTAL'
    GROUP BY week_start
), totals AS (
    SELECT COLUMNS(lambda name: name NOT LIKE '%goal')
    FROM kpis_totals_first
    WHERE warehouse = 'TOTAL'
), weeks AS (
    SELECT replace(warehouse, 'SP', 'HA') AS warehouse, 'WEEK' AS row_type, * EXCLUDE (warehouse)
    FROM kpis_totals_first
    WHERE warehouse <> 'TOTAL'
    UNION ALL BY NAME
    SELECT 'WEEK' AS row_type, totals.*, COLUMNS('_goal$') / nullif(cases, 0)
    FROM totals
    JOIN budgets USING (week_start)
), sums AS (
    SELECT warehouse, 'YTD' AS row_type,
           coalesce(sum(COLUMNS('(cases|sales|hours|cost|pto)$')), 0),
           sum(cases * COLUMNS('_goal$')) / nullif(sum(if(COLUMNS('_goal$') IS NULL, 0, cases)), 0)
    FROM weeks
    GROUP BY warehouse
), report AS (
    SELECT * FROM weeks
    UNION ALL BY NAME
    SELECT *,
           sales / nullif(cases, 0) AS cost_per_case,
           cases / nullif(raw_labor_hours, 0) AS cases_per_hr,
           raw_labor_cost / nullif(cases, 0) AS raw_labor_cost_per_case,
           labor_cost_with_pto / nullif(cases, 0) AS labor_cost_with_pto_per_case,
           loaded_labor_cost / nullif(cases, 0) AS loaded_labor_cost_per_case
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

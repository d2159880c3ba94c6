-- uses: all_site_kpis, fiscal_weeks_extract, weekly_goals
WITH factors AS (
    SELECT upper(regexp_replace(warehouse, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS warehouse, acc_year,
           arg_max(pto_factor, factor_id) AS pto_factor
    FROM pto_factors
    WHERE isfinite(pto_factor) AND pto_factor >= 1 AND acc_year IS NOT NULL
    GROUP BY ALL
), sites AS (
    SELECT acc_year, week_start, warehouse, cases, raw_labor_cost, pto_factor,
           raw_labor_cost * pto_factor AS labor_cost_with_pto,
           loaded_labor_cost_per_case_goal AS goal
    FROM all_site_kpis
    JOIN fiscal_weeks_extract USING (week_start)
    LEFT JOIN weekly_goals USING (week_start, warehouse)
    ASOF LEFT JOIN factors USING (warehouse, acc_year)
), totalled AS (
    SELECT * FROM sites
    UNION ALL BY NAME
    SELECT acc_year, week_start, 'TOTAL' AS warehouse, coalesce(sum(COLUMNS('cases|cost')), 0)
    FROM sites
    GROUP BY acc_year, week_start
)
SELECT * EXCLUDE (goal),
       labor_cost_with_pto * 1.45 AS loaded_labor_cost,
       round_even(loaded_labor_cost / nullif(cases, 0) * 1e6, 0) / 1e6
           AS loaded_labor_cost_per_case,
       goal AS loaded_labor_cost_per_case_goal,
       CASE loaded_labor_cost_per_case > goal
           WHEN true THEN 'over' WHEN false THEN 'met' END AS loaded_status
FROM totalled

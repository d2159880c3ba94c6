-- uses: site_week_sums, weekly_goals, weekly_kpis, annual_report
WITH periods AS (
    SELECT DISTINCT valid_from AS period_start, valid_to AS period_end FROM weekly_goals
), gaps AS (
    SELECT week_start, warehouse, replace(warehouse, 'HA', 'SP') AS code, all_cases AS cases,
           CASE WHEN acc_year = 2026 THEN 'no_prior_year_actual'
                WHEN acc_year <> 2025 THEN 'no_policy'
                WHEN week_start >= DATE '2025-12-28' THEN 'outside_year' END AS by_policy,
           true AS in_report
    FROM annual_report
    WHERE row_type = 'WEEK' AND warehouse <> 'TOTAL' AND raw_labor_cost_per_case_goal IS NULL
    UNION ALL
    SELECT week_start, warehouse, NULL, all_cases, 'no_fiscal_year', false
    FROM weekly_kpis
    WHERE acc_year IS NULL
    UNION ALL
    SELECT week_start, warehouse, warehouse, cases, NULL, false
    FROM site_week_sums
    LEFT JOIN weekly_goals USING (week_start, warehouse)
    WHERE week_start BETWEEN DATE '2024-12-29' AND DATE '2027-01-10'
      AND warehouse NOT IN ('SP', 'JA', 'ML', 'LX', 'WA')
      AND raw_labor_cost_per_case_goal IS NULL
)
SELECT gaps.week_start, gaps.warehouse,
       CASE WHEN by_policy IS NOT NULL THEN by_policy
            WHEN period_start IS NULL THEN 'outside_schedule'
            WHEN dayofweek(period_start) <> dayofweek(gaps.week_start) THEN 'period_starts_midweek'
            WHEN valid_from IS NULL THEN 'site_not_in_period'
            WHEN raw_labor_cost_per_case_goal IS NULL THEN 'no_value'
            ELSE 'no_cases' END AS cause,
       period_start, cases, in_report
FROM gaps
LEFT JOIN weekly_goals goals ON goals.week_start = gaps.week_start AND goals.warehouse = code
LEFT JOIN periods ON gaps.week_start >= period_start AND gaps.week_start < period_end

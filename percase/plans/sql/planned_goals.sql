-- uses: weekly_kpis, sold_case_goals
SELECT week_start, warehouse, cases, all_cases, COLUMNS('_goal$') * (cases / nullif(all_cases, 0))
FROM weekly_kpis
JOIN sold_case_goals USING (week_start, warehouse)

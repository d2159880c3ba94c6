-- uses: kpis_with_transfers, sold_case_goals
SELECT week_start, warehouse, cases, all_cases,
       cases / nullif(all_cases, 0) AS sale_share,
       COLUMNS('_goal$') * sale_share
FROM kpis_with_transfers
JOIN sold_case_goals USING (week_start, warehouse)

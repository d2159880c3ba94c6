-- uses: weekly_kpis
WITH numbered AS (
    SELECT *,
           (1 + (week_start - if(acc_year = 2025, DATE '2024-12-29', DATE '2025-12-28')) // 7)
               ::INTEGER AS week_number
    FROM weekly_kpis
), sites AS (
    SELECT k.week_start, k.warehouse, k.week_number, k.all_cases,
           p.raw_labor_cost_per_case AS raw_labor_cost_per_case_goal,
           p.labor_cost_with_pto_per_case AS labor_cost_with_pto_per_case_goal,
           p.loaded_labor_cost_per_case AS loaded_labor_cost_per_case_goal
    FROM numbered k
    LEFT JOIN numbered p
        ON p.acc_year = 2025 AND p.warehouse = k.warehouse AND p.week_number = k.week_number
    WHERE k.acc_year = 2026 AND k.warehouse <> 'TOTAL'
)
SELECT * FROM sites
UNION ALL
SELECT week_start, 'TOTAL', total.week_number, total.all_cases,
       sum(sites.all_cases * COLUMNS('_goal$')) / nullif(total.all_cases, 0)
FROM sites
JOIN numbered total USING (week_start)
WHERE total.warehouse = 'TOTAL'
GROUP BY week_start, total.week_number, total.all_cases

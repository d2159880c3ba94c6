-- The planned goals of fiscal 2025 per case sold, with totals weighted by cases.
-- uses: weekly_kpis, weekly_goals
WITH sites AS (
    SELECT k.week_start, k.warehouse, k.cases, COLUMNS('_goal$')
    FROM weekly_kpis k
    LEFT JOIN weekly_goals g
        ON g.week_start = k.week_start
       AND g.warehouse = replace(k.warehouse, 'HA', 'SP')
       AND g.week_start >= DATE '2024-12-29' AND g.week_start < DATE '2025-12-28'
    WHERE acc_year = 2025 AND k.warehouse <> 'TOTAL'
)
SELECT * EXCLUDE (cases) FROM sites
UNION ALL
SELECT week_start, 'TOTAL', sum(sites.cases * COLUMNS('_goal$')) / nullif(total.cases, 0)
FROM sites
JOIN weekly_kpis total USING (week_start)
WHERE total.warehouse = 'TOTAL'
GROUP BY week_start, total.cases

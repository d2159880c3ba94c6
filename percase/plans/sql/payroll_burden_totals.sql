-- uses: payroll_load, main_site_factors
WITH sites AS (
    SELECT week_start, warehouse, raw_labor_cost, raw_labor_hours,
           raw_labor_cost * factor AS labor_cost_with_pto
    FROM payroll_load
    LEFT JOIN main_site_factors USING (warehouse)
    WHERE warehouse <> 'TOTAL'
), totalled AS (
    SELECT * FROM sites
    UNION ALL
    SELECT week_start, 'TOTAL', coalesce(sum(COLUMNS('labor')), 0) FROM sites GROUP BY week_start
)
SELECT *, labor_cost_with_pto * 1.45 AS loaded_labor_cost FROM totalled

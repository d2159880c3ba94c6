-- uses: all_site_kpis, labor_hours_model
WITH rates AS (
    SELECT warehouse, sum(raw_labor_cost) / sum(raw_labor_hours) AS hourly_cost
    FROM all_site_kpis
    WHERE raw_labor_cost > 0 AND raw_labor_hours > 0
    GROUP BY warehouse
)
SELECT week_start, warehouse, cases,
       coalesce(
           raw_labor_hours,
           CASE WHEN week_count > 0 THEN greatest(fixed_hours + hours_per_case * cases, 0) END
       ) AS filled_hours,
       hourly_cost,
       coalesce(raw_labor_cost, filled_hours * hourly_cost) AS filled_cost
FROM all_site_kpis
LEFT JOIN labor_hours_model USING (warehouse)
LEFT JOIN rates USING (warehouse)
WHERE raw_labor_cost IS NULL OR raw_labor_hours IS NULL

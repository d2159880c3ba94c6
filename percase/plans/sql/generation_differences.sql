-- uses: weekly_kpis, kpis_totals_first
WITH current_values AS (
    SELECT week_start, warehouse, measure, current_value
    FROM weekly_kpis UNPIVOT (
        current_value FOR measure
        IN (sales, cases, raw_labor_hours, raw_labor_cost, loaded_labor_cost)
    )
), legacy_values AS (
    SELECT week_start, replace(warehouse, 'SP', 'HA') AS warehouse, measure, legacy_value
    FROM kpis_totals_first UNPIVOT (
        legacy_value FOR measure
        IN (sales, cases, raw_labor_hours, raw_labor_cost, loaded_labor_cost)
    )
)
SELECT *
FROM current_values
FULL JOIN legacy_values USING (week_start, warehouse, measure)
WHERE coalesce(abs(current_value - legacy_value) > 0.005, true)

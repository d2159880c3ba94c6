-- uses: main_site_sums, weekly_transfers_extract
WITH sent AS (
    SELECT week_start, upper(right(name, 2)) AS warehouse, quantity
    FROM (UNPIVOT weekly_transfers_extract ON COLUMNS('^weekly_') INTO NAME name VALUE quantity)
), totalled AS (
    SELECT *,
           CASE WHEN warehouse = 'TOTAL'
                THEN coalesce(sum(quantity) OVER (PARTITION BY week_start), 0)
                ELSE quantity END AS transfer_cases
    FROM main_site_sums
    LEFT JOIN sent USING (week_start, warehouse)
), exact AS (
    SELECT acc_year, week_start, warehouse, transfer_cases,
           coalesce(cases, 0) + coalesce(transfer_cases, 0) AS all_cases, cases, sales,
           sales / nullif(all_cases, 0) AS sales_per_case,
           hours AS raw_labor_hours,
           all_cases / nullif(hours, 0) AS cases_per_hr,
           cost AS raw_labor_cost,
           cost / nullif(all_cases, 0) AS raw_labor_cost_per_case,
           pto_cost AS labor_cost_with_pto,
           pto_cost / nullif(all_cases, 0) AS labor_cost_with_pto_per_case,
           pto_cost * 1.45 AS loaded_labor_cost,
           loaded_labor_cost / nullif(all_cases, 0) AS loaded_labor_cost_per_case
    FROM totalled
)
SELECT acc_year, week_start, warehouse,
       round_even(COLUMNS(* EXCLUDE (acc_year, week_start, warehouse)) * 1e6, 0) / 1e6
FROM exact

-- uses: main_site_sums
WITH exact AS (
    SELECT acc_year, week_start, warehouse, coalesce(cases, 0) AS all_cases, cases, sales,
           sales / nullif(all_cases, 0) AS sales_per_case,
           hours AS raw_labor_hours,
           all_cases / nullif(hours, 0) AS cases_per_hr,
           cost AS raw_labor_cost,
           cost / nullif(all_cases, 0) AS raw_labor_cost_per_case,
           pto_cost AS labor_cost_with_pto,
           pto_cost / nullif(all_cases, 0) AS labor_cost_with_pto_per_case,
           pto_cost * 1.45 AS loaded_labor_cost,
           loaded_labor_cost / nullif(all_cases, 0) AS loaded_labor_cost_per_case
    FROM main_site_sums
)
SELECT acc_year, week_start, warehouse,
       round_even(COLUMNS(* EXCLUDE (acc_year, week_start, warehouse)) * 1e6, 0) / 1e6
FROM exact

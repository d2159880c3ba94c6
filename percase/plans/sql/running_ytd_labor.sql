-- uses: all_site_kpis, fiscal_weeks_extract
SELECT acc_year, week_start, warehouse,
       sum(cases) OVER year_so_far AS ytd_cases,
       sum(coalesce(raw_labor_cost, 0)) OVER year_so_far AS ytd_cost,
       ytd_cost / nullif(ytd_cases, 0) AS ytd_cost_per_case,
       sum(coalesce(raw_labor_cost, 0)) OVER four_weeks / nullif(sum(cases) OVER four_weeks, 0)
           AS trailing_cost_per_case
FROM all_site_kpis
LEFT JOIN fiscal_weeks_extract USING (week_start)
WINDOW year_so_far AS (PARTITION BY warehouse, acc_year ORDER BY week_start),
       four_weeks AS (PARTITION BY warehouse ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING)
QUALIFY acc_year IS NOT NULL

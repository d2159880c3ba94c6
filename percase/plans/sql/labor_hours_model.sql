-- uses: all_site_kpis
SELECT warehouse, count(*) AS week_count,
       regr_intercept(raw_labor_hours, cases) AS fixed_hours,
       regr_slope(raw_labor_hours, cases) AS hours_per_case,
       CASE WHEN count(DISTINCT raw_labor_hours) > 1 THEN regr_r2(raw_labor_hours, cases) END
           AS r_squared
FROM all_site_kpis
WHERE cases > 0 AND raw_labor_hours > 0
GROUP BY warehouse
HAVING count(*) >= 8 AND count(DISTINCT cases) > 1

-- uses: payroll_load
WITH rates AS (
    SELECT week_start, warehouse, raw_labor_cost / raw_labor_hours AS hourly_cost,
           median(raw_labor_cost / raw_labor_hours) OVER site AS usual_hourly_cost
    FROM payroll_load
    WHERE warehouse <> 'TOTAL' AND raw_labor_cost > 0 AND raw_labor_hours > 0
    WINDOW site AS (PARTITION BY warehouse)
    QUALIFY count(*) OVER site >= 8
), spreads AS (
    SELECT *,
           median(abs(hourly_cost - usual_hourly_cost)) OVER (PARTITION BY warehouse)
               AS usual_deviation
    FROM rates
)
SELECT *,
       abs(hourly_cost - usual_hourly_cost)
           > greatest(6 * usual_deviation, 0.01 * usual_hourly_cost) AS is_outlier
FROM spreads

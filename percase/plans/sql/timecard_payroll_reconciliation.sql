-- uses: clock_weeks, payroll_load
SELECT week_start, warehouse, total_hours AS clock_hours, total_pay AS clock_pay,
       raw_labor_cost, raw_labor_hours,
       CASE WHEN raw_labor_hours IS NULL THEN 'no_payroll'
            WHEN entry_count IS NULL THEN 'no_clock'
            WHEN abs(total_hours - raw_labor_hours) <= 0.02 * abs(raw_labor_hours) + 0.0501
                THEN 'agrees'
            ELSE 'differs' END AS status
FROM clock_weeks
FULL JOIN (FROM payroll_load WHERE warehouse <> 'TOTAL') USING (week_start, warehouse)

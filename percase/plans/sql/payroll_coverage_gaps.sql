-- uses: site_week_sums, payroll_load
SELECT week_start, warehouse,
       CASE WHEN file_id IS NULL THEN 'no_payroll'
            WHEN line_count IS NULL THEN 'no_sales'
            WHEN raw_labor_cost IS NULL OR raw_labor_hours IS NULL THEN 'partial_payroll'
       END AS gap_kind,
       cases, raw_labor_cost, raw_labor_hours
FROM site_week_sums
FULL JOIN payroll_load USING (week_start, warehouse)
WHERE warehouse <> 'TOTAL'
  AND week_start BETWEEN DATE '2024-12-29' AND DATE '2027-01-10'
  AND gap_kind IS NOT NULL

-- uses: payroll_entries
SELECT week_start, warehouse, raw_labor_cost, raw_labor_hours, file_id, saved_at,
       count(*) OVER site_week AS file_count
FROM payroll_entries
WINDOW site_week AS (PARTITION BY week_start, warehouse)
QUALIFY row_number() OVER (site_week ORDER BY saved_at DESC, file_id DESC) = 1

-- uses: payroll_entries
SELECT week_start, warehouse, raw_labor_cost, raw_labor_hours, file_id
FROM payroll_entries
QUALIFY row_number() OVER (
    PARTITION BY week_start, warehouse ORDER BY saved_at DESC, file_id DESC
) = 1

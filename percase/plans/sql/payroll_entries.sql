-- The last entry for each week and site of every accepted payroll file.
-- uses: typed_payroll
SELECT layout, file_id, saved_at, week_start, warehouse, raw_labor_cost, raw_labor_hours
FROM typed_payroll
JOIN labor_documents USING (file_id)
WHERE file_id NOT IN (SELECT file_id FROM typed_payroll WHERE is_bad)
  AND week_start IS NOT NULL
  AND warehouse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, week_start, warehouse ORDER BY position DESC) = 1

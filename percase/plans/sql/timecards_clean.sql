-- uses: clock_values
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record_no)::INTEGER AS entry_no,
       warehouse, job_title, work_date, total_hours, pay_amount AS pay_rate_amount
FROM clock_values
WHERE file_kind = 'timecard'
  AND work_date IS NOT NULL AND total_hours IS NOT NULL AND pay_amount IS NOT NULL

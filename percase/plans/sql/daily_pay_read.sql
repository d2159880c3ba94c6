-- uses: clock_values
SELECT file_id, (record_no - 1)::INTEGER AS entry_no, warehouse, work_date, total_hours, pay_amount
FROM clock_values
WHERE file_kind = 'daily_pay'

-- uses: timecards_clean, daily_pay_read
WITH first_copies AS (
    SELECT min(file_id) AS file_id, file_kind
    FROM time_exports
    GROUP BY file_kind, file_bytes,
             nullif(upper(regexp_replace(warehouse, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')
), entries AS (
    SELECT * RENAME (pay_rate_amount AS pay_amount) FROM timecards_clean
    UNION ALL BY NAME SELECT * FROM daily_pay_read
)
SELECT file_id, entry_no, file_kind, warehouse, job_title, work_date,
       work_date - dayofweek(work_date)::INTEGER AS week_start, total_hours, pay_amount
FROM entries
JOIN first_copies USING (file_id)

-- uses: payroll_entries, payroll_load
WITH batches AS (
    SELECT week_start, warehouse,
           CASE WHEN saved_at < TIMESTAMP '2026-01-01' THEN 1
                WHEN saved_at < TIMESTAMP '2027-01-01' THEN 2
                ELSE 3 END AS batch
    FROM payroll_entries
)
SELECT payroll_load.*, min(batch) AS first_batch, max(batch) AS last_batch
FROM payroll_load
JOIN batches USING (week_start, warehouse)
GROUP BY ALL

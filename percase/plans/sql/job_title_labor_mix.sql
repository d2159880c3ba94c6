-- uses: labor_entries_union, site_week_sums
WITH titles AS (
    SELECT week_start, warehouse, job_title, count(*) AS entry_count,
           round(sum(total_hours), 2) AS total_hours, round(sum(pay_amount), 2) AS total_pay
    FROM labor_entries_union
    WHERE file_kind = 'timecard' AND warehouse IS NOT NULL
    GROUP BY week_start, warehouse, job_title
)
SELECT titles.*,
       total_pay / nullif(total_hours, 0) AS hourly_pay,
       total_hours / nullif(round(sum(total_hours) OVER (PARTITION BY week_start, warehouse), 2), 0)
           AS hours_share,
       total_pay / nullif(cases, 0) AS pay_per_case
FROM titles
LEFT JOIN site_week_sums USING (week_start, warehouse)

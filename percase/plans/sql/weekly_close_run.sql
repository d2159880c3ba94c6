-- uses: weekly_transfers_extract, annual_report
WITH jobs(job_name, stage) AS (
    VALUES ('weekly_sales_extract', 'extract'),
           ('fiscal_weeks_extract', 'extract'),
           ('weekly_transfers_extract', 'extract'),
           ('payroll_load', 'transform'),
           ('goals_load', 'transform'),
           ('weekly_kpis', 'transform'),
           ('annual_report', 'report')
), stored(job, week_start, control) AS (
    SELECT 'weekly_sales_extract', week_start, cases FROM weekly_sales_extract
    UNION ALL SELECT 'fiscal_weeks_extract', week_start, acc_week_number FROM fiscal_weeks_extract
    UNION ALL
    SELECT 'weekly_transfers_extract', week_start, list_sum([*COLUMNS('^weekly_')])
    FROM weekly_transfers_extract
    UNION ALL SELECT 'payroll_load', week_start, raw_labor_cost FROM payroll_load
    UNION ALL SELECT 'goals_load', NULL, raw_labor_cost_per_case_goal FROM goals_load
    UNION ALL SELECT 'weekly_kpis', week_start, cases FROM weekly_kpis
    UNION ALL SELECT 'annual_report', week_start, cases FROM annual_report
)
SELECT job_name, stage, count(job) AS row_count,
       min(week_start) AS first_week, max(week_start) AS last_week,
       coalesce(sum(control), 0) AS control_total
FROM jobs
LEFT JOIN stored ON job = job_name
GROUP BY ALL

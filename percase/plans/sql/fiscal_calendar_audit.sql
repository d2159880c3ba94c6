-- uses: finite_sales, fiscal_weeks_extract, fiscal_years
WITH sold AS (
    SELECT week_start, count(*) AS line_count, coalesce(sum(shipped_cases), 0) AS cases
    FROM finite_sales
    JOIN dim_time USING (time_key)
    GROUP BY week_start
), days AS (
    SELECT week_start, count(DISTINCT week_day_number) AS day_count, count(*) AS row_count
    FROM fiscal_calendar
    GROUP BY week_start
)
SELECT week_start, w.acc_year, acc_week_number,
       CASE WHEN w.acc_year IS NULL THEN 'no_first_day'
            WHEN w.acc_year <> y.acc_year OR week_start <> first_day + 7 * (acc_week_number - 1)
                THEN 'misnumbered'
            WHEN day_count < 7 THEN 'missing_days'
            WHEN row_count > day_count THEN 'repeated_days' END AS problem,
       line_count, cases
FROM sold
LEFT JOIN fiscal_weeks_extract w USING (week_start)
LEFT JOIN days USING (week_start)
LEFT JOIN fiscal_years y ON week_start >= first_day AND week_start < next_first_day
WHERE problem IS NOT NULL

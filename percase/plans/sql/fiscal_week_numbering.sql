-- uses: payroll_load, fiscal_years
WITH placed AS (
    SELECT week_start, warehouse, acc_year, week_start - first_day AS days
    FROM payroll_load
    LEFT JOIN fiscal_years ON week_start >= first_day AND week_start < next_first_day
)
SELECT week_start, warehouse, acc_year,
       CASE WHEN days % 7 = 0 THEN 1 + days // 7 END::INTEGER AS week_number,
       CASE WHEN days IS NULL THEN 'unknown_year' WHEN days % 7 <> 0 THEN 'off_boundary' END
           AS problem
FROM placed

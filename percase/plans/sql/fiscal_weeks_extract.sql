SELECT DISTINCT acc_year, week_start, acc_week_number
FROM fiscal_calendar
WHERE week_day_number = 1

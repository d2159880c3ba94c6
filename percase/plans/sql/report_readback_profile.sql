-- uses: report_figures
SELECT acc_year, warehouse, column_name, count(*) AS row_count, count(figure) AS non_null_count,
       min(week_start) AS first_week, max(week_start) AS last_week
FROM report_figures
GROUP BY ALL

-- uses: sales_grid_extract
SELECT * FROM sales_grid_extract
UNION ALL
SELECT week_start, 'Totals', sum(sales), sum(cases), avg(cost_per_case)
FROM sales_grid_extract
GROUP BY week_start

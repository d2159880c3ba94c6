-- uses: main_site_lines
SELECT week_start, warehouse, count(*) AS line_count,
       sum(net_sales) AS sales, sum(shipped_cases) AS cases,
       week_start <= DATE '2027-01-10' AS is_closed
FROM main_site_lines
GROUP BY week_start, warehouse

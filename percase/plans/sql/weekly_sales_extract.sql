-- uses: reported_lines
SELECT week_start, warehouse, sum(net_sales) AS sales, sum(shipped_cases) AS cases
FROM reported_lines
GROUP BY ALL

-- uses: network_lines
SELECT week_start, warehouse, count(*) AS line_count,
       round(coalesce(sum(net_sales), 0), 2) AS sales, coalesce(sum(shipped_cases), 0) AS cases
FROM network_lines
GROUP BY ALL

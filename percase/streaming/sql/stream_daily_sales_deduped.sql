-- uses: network_lines
SELECT cal_date, warehouse, count(*) AS line_count,
       round(coalesce(sum(net_sales), 0), 2) AS sales, coalesce(sum(shipped_cases), 0) AS cases
FROM (SELECT DISTINCT * FROM network_lines)
GROUP BY ALL

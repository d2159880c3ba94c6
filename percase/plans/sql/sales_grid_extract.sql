-- uses: sales_lines_extract
WITH lines AS (
    SELECT * FROM sales_lines_extract
    WHERE coalesce(customer_name, '') NOT IN ('STOCK CORRECTIONS', 'DOCK PASSTHROUGH')
), grid AS (
    SELECT week_start, unnest((SELECT list(DISTINCT warehouse) FROM lines)) AS warehouse
    FROM (SELECT DISTINCT week_start FROM lines)
)
SELECT week_start, warehouse,
       coalesce(sum(net_sales), 0) AS sales,
       coalesce(sum(shipped_cases), 0) AS cases,
       sales / nullif(cases, 0) AS cost_per_case
FROM grid
LEFT JOIN lines USING (week_start, warehouse)
GROUP BY week_start, warehouse

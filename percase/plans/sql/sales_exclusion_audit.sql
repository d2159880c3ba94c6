-- uses: finite_sales
SELECT CASE WHEN t.time_key IS NULL THEN 'no_time'
            WHEN c.customer_key IS NULL THEN 'no_customer'
            WHEN w.warehouse_key IS NULL THEN 'no_warehouse'
            WHEN week_start < DATE '2024-12-29' THEN 'before_start'
            WHEN week_start > DATE '2027-01-10' THEN 'open_week'
            WHEN coalesce(warehouse, '') NOT IN ('SP', 'ML', 'JA', 'WA', 'LX') THEN 'other_site'
            WHEN customer_name IS NULL THEN 'unnamed_customer'
            WHEN customer_name IN ('STOCK CORRECTIONS', 'DOCK PASSTHROUGH') THEN 'excluded_customer'
            ELSE 'reported' END AS outcome,
       count(*) AS line_count,
       coalesce(sum(net_sales), 0) AS sales,
       coalesce(sum(shipped_cases), 0) AS cases
FROM finite_sales f
LEFT JOIN dim_time t ON t.time_key = f.time_key
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_warehouses w ON w.warehouse_key = f.warehouse_key
GROUP BY ALL

-- Lines of real customers at the main sites from the report's first week on, open week included.
-- uses: finite_sales
SELECT *
FROM finite_sales
JOIN dim_time USING (time_key)
JOIN dim_customers USING (customer_key)
JOIN dim_warehouses USING (warehouse_key)
WHERE week_start >= DATE '2024-12-29'
  AND warehouse IN ('SP', 'ML', 'JA', 'WA', 'LX')
  AND customer_name NOT IN ('STOCK CORRECTIONS', 'DOCK PASSTHROUGH')

-- uses: finite_sales
SELECT cal_date, week_start, customer_name, net_sales, shipped_cases, warehouse, division
FROM finite_sales
JOIN dim_time USING (time_key)
JOIN dim_customers USING (customer_key)
JOIN dim_warehouses USING (warehouse_key)
JOIN dim_products USING (product_key)
JOIN dim_commodities USING (commodity_key)
WHERE week_start BETWEEN DATE '2024-12-29' AND DATE '2027-01-10'
  AND warehouse IN ('SP', 'ML', 'JA', 'WA', 'LX')

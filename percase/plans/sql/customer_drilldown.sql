-- uses: sales_lines_extract
SELECT *
FROM sales_lines_extract
WHERE cal_date BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
  AND customer_name = 'DOCK PASSTHROUGH'

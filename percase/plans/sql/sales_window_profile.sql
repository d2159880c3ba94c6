-- uses: sales_lines_extract
WITH counts AS (
    SELECT count(*) AS row_count, count(COLUMNS(*))
    FROM sales_lines_extract
    WHERE cal_date BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
)
SELECT column_name,
       CASE WHEN column_name IN ('cal_date', 'week_start') THEN 'date'
            WHEN column_name IN ('net_sales', 'shipped_cases') THEN 'double'
            ELSE 'string' END AS data_type,
       row_count, non_null_count
FROM counts UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))

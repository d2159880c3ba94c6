-- uses: sales_lines_extract
WITH placed AS (
    SELECT row_number() OVER (
               ORDER BY week_start, warehouse, cal_date, customer_name NULLS LAST,
                        division NULLS LAST, net_sales NULLS LAST, shipped_cases NULLS LAST
           ) AS place,
           greatest(count(*) OVER () - 50, 0) AS before_tail,
           *
    FROM sales_lines_extract
)
SELECT 'head' AS side, place::INTEGER AS row_no, * EXCLUDE (place, before_tail)
FROM placed
WHERE place <= 100
UNION ALL
SELECT 'tail', (place - before_tail)::INTEGER, * EXCLUDE (place, before_tail)
FROM placed
WHERE place > before_tail

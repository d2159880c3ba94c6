-- uses: finite_sales, fiscal_weeks_extract
WITH lines AS (
    SELECT acc_year, net_sales, shipped_cases, case_ship_weight,
           coalesce(nullif(upper(
               regexp_replace(COLUMNS('^(division|commodity)$'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
           ), ''), 'UNKNOWN')
    FROM finite_sales
    JOIN dim_time USING (time_key)
    JOIN fiscal_weeks_extract USING (week_start)
    LEFT JOIN dim_customers USING (customer_key)
    LEFT JOIN dim_products USING (product_key)
    LEFT JOIN dim_commodities USING (commodity_key)
), cubed AS (
    SELECT acc_year,
           ['detail', 'division', 'commodity', 'year'][grouping(division, commodity) + 1]
               AS row_level,
           division, commodity, count(*) AS line_count,
           coalesce(sum(net_sales), 0) AS sales,
           coalesce(sum(shipped_cases), 0) AS cases,
           coalesce(sum(case_ship_weight), 0) AS weight
    FROM lines
    GROUP BY acc_year, CUBE (division, commodity)
)
SELECT * REPLACE (coalesce(division, 'TOTAL') AS division,
                  coalesce(commodity, 'TOTAL') AS commodity),
       sales / nullif(cases, 0) AS sales_per_case
FROM cubed

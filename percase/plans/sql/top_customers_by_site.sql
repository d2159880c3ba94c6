-- uses: network_lines, fiscal_weeks_extract
WITH volumes AS (
    SELECT acc_year, warehouse, customer_key, customer_name,
           coalesce(sum(shipped_cases), 0) AS cases
    FROM network_lines
    JOIN fiscal_weeks_extract USING (week_start)
    JOIN dim_customers USING (customer_key)
    WHERE coalesce(customer_name, '') NOT IN ('STOCK CORRECTIONS', 'DOCK PASSTHROUGH')
    GROUP BY ALL
)
SELECT acc_year, warehouse,
       row_number() OVER (site_year ORDER BY cases DESC, customer_key)::INTEGER AS rank_no,
       customer_key, customer_name, cases,
       cases / nullif(sum(cases) OVER site_year, 0) AS case_share
FROM volumes
WINDOW site_year AS (PARTITION BY acc_year, warehouse)
QUALIFY rank_no <= 10

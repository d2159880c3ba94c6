-- uses: finite_sales, fiscal_weeks_extract
SELECT product_key, acc_week_number,
       sum(shipped_cases) FILTER (acc_year = 2026) AS cases,
       round(sum(net_sales) FILTER (acc_year = 2026), 2) AS sales,
       sum(shipped_cases) FILTER (acc_year = 2025) AS prior_cases,
       round(sum(net_sales) FILTER (acc_year = 2025), 2) AS prior_sales,
       cases / nullif(prior_cases, 0) AS case_ratio
FROM finite_sales
JOIN dim_time USING (time_key)
JOIN fiscal_weeks_extract USING (week_start)
WHERE product_key IS NOT NULL AND acc_year IN (2025, 2026)
GROUP BY product_key, acc_week_number

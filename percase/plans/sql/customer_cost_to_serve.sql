-- uses: reported_lines, weekly_kpis
WITH shares AS (
    SELECT acc_year, customer_key, shipped_cases, net_sales,
           loaded_labor_cost * shipped_cases
               / sum(shipped_cases) OVER (PARTITION BY l.week_start, l.warehouse) AS share
    FROM reported_lines l
    JOIN weekly_kpis k
        ON k.week_start = l.week_start AND k.warehouse = replace(l.warehouse, 'SP', 'HA')
    WHERE shipped_cases > 0 AND acc_year IS NOT NULL
)
SELECT acc_year, customer_key, sum(shipped_cases) AS cases, coalesce(sum(net_sales), 0) AS sales,
       coalesce(sum(shipped_cases) FILTER (share IS NOT NULL), 0) AS costed_cases,
       coalesce(sum(share), 0) AS allocated_cost,
       allocated_cost / nullif(costed_cases, 0) AS cost_per_case
FROM shares
GROUP BY acc_year, customer_key

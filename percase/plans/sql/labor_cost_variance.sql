-- uses: all_site_kpis, fiscal_weeks_extract
WITH weeks AS (
    SELECT *
    FROM all_site_kpis
    JOIN fiscal_weeks_extract USING (week_start)
    WHERE cases > 0 AND raw_labor_hours > 0 AND raw_labor_cost > 0
), sums AS (
    SELECT warehouse, count(*)::INTEGER AS week_count,
           sum(a.cases) AS q0, sum(a.raw_labor_hours) AS h0, sum(a.raw_labor_cost) AS c0,
           sum(b.cases) AS q1, sum(b.raw_labor_hours) AS h1, sum(b.raw_labor_cost) AS c1
    FROM weeks a
    JOIN weeks b USING (warehouse, acc_week_number)
    WHERE a.acc_year = 2025 AND b.acc_year = 2026
    GROUP BY warehouse
)
SELECT warehouse, week_count, c0 AS prior_cost,
       c0 * q1 / q0 AS cost_at_new_volume, c0 * h1 / h0 AS cost_at_new_hours, c1 AS current_cost,
       q1 / q0 AS volume_factor,
       (h1 / q1) / (h0 / q0) AS efficiency_factor,
       (c1 / h1) / (c0 / h0) AS wage_factor
FROM sums

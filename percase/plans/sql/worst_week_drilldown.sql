-- uses: annual_report, reported_lines
WITH worst AS (
    SELECT warehouse, week_start, week_start - 364 AS goal_week,
           raw_labor_cost - raw_labor_cost_per_case_goal * cases AS excess_cost
    FROM annual_report
    WHERE row_type = 'WEEK' AND acc_year = 2026 AND warehouse <> 'TOTAL'
      AND raw_status = 'over' AND cases > 0
    QUALIFY row_number() OVER (PARTITION BY warehouse ORDER BY excess_cost DESC, week_start) = 1
), chosen AS (
    SELECT worst.*, customer_key, customer_name, shipped_cases,
           line.week_start = worst.week_start AS in_worst
    FROM worst
    JOIN reported_lines line
        ON replace(line.warehouse, 'SP', 'HA') = worst.warehouse
       AND line.week_start IN (worst.week_start, goal_week)
)
SELECT * EXCLUDE (shipped_cases, in_worst),
       count(*) FILTER (in_worst) AS line_count,
       coalesce(sum(shipped_cases) FILTER (in_worst), 0) AS cases,
       count(*) FILTER (NOT in_worst) AS goal_week_lines,
       coalesce(sum(shipped_cases) FILTER (NOT in_worst), 0) AS goal_week_cases
FROM chosen
GROUP BY ALL

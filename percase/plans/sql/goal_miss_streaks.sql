-- uses: all_site_kpis, weekly_goals
WITH misses AS (
    SELECT week_start, warehouse, raw_labor_cost - raw_labor_cost_per_case_goal * cases AS excess,
           lag(week_start) OVER (PARTITION BY warehouse ORDER BY week_start)
               IS DISTINCT FROM week_start - 7 AS opens
    FROM all_site_kpis
    JOIN weekly_goals USING (week_start, warehouse)
    WHERE cases > 0 AND raw_labor_cost_per_case > raw_labor_cost_per_case_goal
), streaks AS (
    SELECT *,
           max(week_start) FILTER (opens) OVER (PARTITION BY warehouse ORDER BY week_start)
               AS first_week
    FROM misses
)
SELECT warehouse, first_week, max(week_start) AS last_week, count(*)::INTEGER AS week_count,
       sum(excess) AS excess_cost
FROM streaks
GROUP BY ALL

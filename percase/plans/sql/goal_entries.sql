-- The last entry for each period and site of every accepted goal file.
-- uses: goal_statements, goal_values
WITH last_entries AS (
    SELECT * EXCLUDE (metrics)
    FROM goal_statements
    WHERE file_id NOT IN (SELECT file_id FROM goal_statements WHERE metrics IS NULL)
      AND warehouse <> ''
    QUALIFY position = max(position) OVER (PARTITION BY file_id, period_label, warehouse)
)
SELECT period_label, period_kind, warehouse,
       max(metric_value) FILTER (metric_name = 'raw_labor_cost/case_goal')
           AS raw_labor_cost_per_case_goal,
       max(metric_value) FILTER (metric_name = 'labor_cost_with_pto/case_goal')
           AS labor_cost_with_pto_per_case_goal,
       max(metric_value) FILTER (metric_name = 'loaded_labor_cost/case_goal')
           AS loaded_labor_cost_per_case_goal,
       file_id, saved_at, position
FROM last_entries
LEFT JOIN goal_values USING (file_id, position)
GROUP BY ALL

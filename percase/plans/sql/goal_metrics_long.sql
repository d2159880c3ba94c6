-- uses: goals_load, goal_entries, goal_values
SELECT period_label, warehouse, metric_name, metric_value
FROM goals_load
JOIN goal_entries USING (file_id, period_label, warehouse)
JOIN goal_values USING (file_id, position)

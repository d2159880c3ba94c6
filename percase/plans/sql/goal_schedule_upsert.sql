-- uses: goal_entries, weekly_goals
WITH dated AS (
    SELECT *, try_cast(period_label AS DATE) AS valid_from
    FROM goal_entries
    WHERE period_kind = 'date' AND saved_at < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY period_label, warehouse ORDER BY saved_at DESC, file_id DESC
    ) = 1
), periods AS (
    SELECT *,
           (date_trunc('month', valid_from) + INTERVAL 2 MONTH)::DATE AS limit_day,
           coalesce(
               (SELECT min(n.valid_from) FROM dated n WHERE n.valid_from > dated.valid_from),
               limit_day + (7 - isodow(limit_day))::INTEGER
           ) AS valid_to
    FROM dated
), earlier AS (
    SELECT unnest(range(valid_from, valid_to, INTERVAL 7 DAY))::DATE AS week_start, warehouse,
           [raw_labor_cost_per_case_goal, labor_cost_with_pto_per_case_goal,
            loaded_labor_cost_per_case_goal] AS before
    FROM periods
)
SELECT week_start, warehouse,
       CASE WHEN before IS NULL THEN 'insert'
            WHEN valid_from IS NULL THEN 'delete'
            WHEN before IS DISTINCT FROM [raw_labor_cost_per_case_goal,
                labor_cost_with_pto_per_case_goal, loaded_labor_cost_per_case_goal] THEN 'update'
            ELSE 'same' END AS change_kind,
       COLUMNS('_goal$'),
       before[1] AS previous_raw_goal
FROM weekly_goals
FULL JOIN earlier USING (week_start, warehouse)

-- uses: goal_entries
SELECT * EXCLUDE (saved_at, position)
FROM goal_entries
QUALIFY row_number() OVER (
    PARTITION BY period_label, warehouse ORDER BY saved_at DESC, file_id DESC
) = 1

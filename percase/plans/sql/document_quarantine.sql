-- The reason for a rejection is free text, so it is left out here.
-- uses: json_documents, typed_payroll, payroll_entries, goal_statements, goal_entries
WITH counts AS (
    SELECT file_id, count(*) AS entries FROM payroll_entries GROUP BY ALL
    UNION ALL SELECT file_id, count(*) FROM goal_entries GROUP BY ALL
), rejected AS (
    SELECT file_id FROM typed_payroll WHERE is_bad
    UNION SELECT file_id FROM goal_statements WHERE metrics IS NULL
    UNION SELECT file_id FROM json_documents WHERE file_kind = 'goals' AND as_object IS NULL
)
SELECT file_id,
       CASE WHEN file_kind = 'goals' THEN 'goals'
            WHEN as_object IS NOT NULL THEN 'nested'
            WHEN as_array IS NOT NULL THEN 'records'
            ELSE 'text' END AS layout,
       CASE WHEN file_id IN (FROM rejected) THEN 'rejected'
            WHEN entries IS NULL THEN 'empty'
            ELSE 'loaded' END AS status,
       coalesce(entries, 0) AS entry_count
FROM json_documents
LEFT JOIN counts USING (file_id)
WHERE file_kind IN ('payroll', 'goals')

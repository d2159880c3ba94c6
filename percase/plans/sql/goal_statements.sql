-- What the goal files say under a year or a date. A row without metrics rejects its file.
-- uses: nested_entries, goal_period_labels
SELECT e.file_id, saved_at, position, period_kind, metrics,
       coalesce(anchor_date::VARCHAR, lpad(goal_year::VARCHAR, 4, '0')) AS period_label,
       upper(regexp_replace(site, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS warehouse
FROM nested_entries e
JOIN goal_period_labels l ON l.file_id = e.file_id AND l.raw_label = e.label
WHERE period_kind <> 'other'

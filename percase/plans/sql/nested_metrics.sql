-- The third level of every JSON object, as text; a JSON null is the text null.
-- uses: nested_entries
SELECT file_id, position, m.key AS metric_name, coalesce(m.value ->> '$', 'null') AS metric_text
FROM nested_entries, json_each(metrics) m
QUALIFY m.id = max(m.id) OVER (PARTITION BY file_id, position, m.key)

-- What the payroll files of all three layouts say, still as text.
-- uses: json_documents, nested_entries, nested_metrics
WITH nested AS (
    SELECT file_id, position, label AS week, site, metrics IS NULL AS misshapen,
           max(metric_text) FILTER (metric_name = 'raw_labor_cost') AS cost,
           max(metric_text) FILTER (metric_name = 'raw_labor_hours') AS hours
    FROM nested_entries
    LEFT JOIN nested_metrics USING (file_id, position)
    WHERE file_kind = 'payroll' AND (metrics IS NULL OR regexp_matches(site, '[^\s\pZ]'))
    GROUP BY ALL
), elements AS (
    SELECT file_id, [e.id, 0]::BIGINT[] AS position,
           CASE WHEN e.type = 'OBJECT' THEN e.value END AS fields
    FROM json_documents, json_each(as_array) e
    WHERE file_kind = 'payroll'
), last_fields AS (
    SELECT file_id, position, f.key, f.value ->> '$' AS text
    FROM elements, json_each(fields) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY file_id, position, f.key)
), records AS (
    SELECT file_id, position, fields IS NULL AS misshapen,
           coalesce(r['week_start'], r['week'], r['weekdate']) AS week,
           coalesce(r['warehouse'], r['site'], r['wh']) AS site,
           coalesce(r['raw_labor_cost'], r['labor_cost']) AS cost,
           coalesce(r['raw_labor_hours'], r['labor_hours']) AS hours
    FROM elements
    LEFT JOIN (
        SELECT file_id, position, map_from_entries(list((key, text))) AS r
        FROM last_fields
        GROUP BY ALL
    ) USING (file_id, position)
), dumps AS (
    SELECT file_id,
           string_split(regexp_replace(
               regexp_replace(file_text, '[\s\pZ]+', ' ', 'g'),
               '\b(\d{4}-\d\d-\d\d)\b', chr(10) || '\1', 'g'
           ), chr(10))[2:] AS blocks
    FROM json_documents
    WHERE file_kind = 'payroll' AND as_object IS NULL AND as_array IS NULL
), dumped AS (
    SELECT file_id, [block_no, entry_no] AS position, false AS misshapen, block[:10] AS week,
           split_part(entry, ' ', 1) AS site,
           split_part(entry, ' ', 3) AS cost,
           split_part(entry, ' ', 5) AS hours
    FROM dumps,
         unnest(blocks) WITH ORDINALITY b(block, block_no),
         unnest(regexp_extract_all(
             block, '(?i)\b[a-z]{2,3} raw_labor_cost \d*\.?\d+ raw_labor_hours \d*\.?\d+'
         )) WITH ORDINALITY e(entry, entry_no)
)
SELECT 'nested' AS layout, * FROM nested
UNION ALL BY NAME SELECT 'records' AS layout, * FROM records
UNION ALL BY NAME SELECT 'text' AS layout, * FROM dumped

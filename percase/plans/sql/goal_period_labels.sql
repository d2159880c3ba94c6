-- uses: json_documents
WITH labels AS (
    SELECT DISTINCT file_id, raw_label,
           regexp_replace(raw_label, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS trimmed
    FROM json_documents, unnest(json_keys(as_object)) k(raw_label)
    WHERE file_kind = 'goals'
), parsed AS (
    SELECT *,
           try_cast(regexp_extract(trimmed, '^\d{4}$') AS INTEGER) AS goal_year,
           try_strptime(
               regexp_extract(trimmed, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})$'),
               ['%Y-%m-%d', '%m/%d/%Y']
           )::DATE AS anchor_date
    FROM labels
)
SELECT file_id, raw_label,
       CASE WHEN goal_year IS NOT NULL THEN 'year'
            WHEN anchor_date IS NOT NULL THEN 'date'
            ELSE 'other' END AS period_kind,
       goal_year, anchor_date,
       CASE WHEN length(raw_label) = 4 THEN 'year'
            WHEN anchor_date IS NOT NULL THEN 'date'
            ELSE 'error' END AS strict_kind
FROM parsed

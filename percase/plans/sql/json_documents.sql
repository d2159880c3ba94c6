-- Each hand-kept file with its content as an object or an array, if it is one.
-- DuckDB also accepts trailing commas, NaN and Infinity, which standard JSON does not.
WITH checked AS (
    SELECT *,
           CASE WHEN json_valid(file_text) AND NOT regexp_matches(
               regexp_replace(file_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'
           ) THEN file_text::JSON END AS content
    FROM labor_documents
)
SELECT file_id, saved_at, file_kind, file_text,
       CASE WHEN json_type(content) = 'OBJECT' THEN content END AS as_object,
       CASE WHEN json_type(content) = 'ARRAY' THEN content END AS as_array
FROM checked

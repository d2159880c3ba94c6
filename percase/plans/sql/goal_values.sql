-- Every metric of the nested files as a number; null if it is none.
-- uses: nested_metrics
SELECT file_id, position, metric_name,
       try_cast(regexp_extract(
           metric_text, '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1
       ) AS DOUBLE) AS metric_value
FROM nested_metrics

-- The payroll statements with their types, and whether each is a reason to reject its file.
-- uses: payroll_statements
WITH trimmed AS (
    SELECT layout, file_id, position, misshapen,
           regexp_replace(COLUMNS('week|site|cost|hours'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM payroll_statements
)
SELECT layout, file_id, position,
       try_strptime(
           regexp_extract(week, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([T ]\d.*)?$', 1),
           ['%Y-%m-%d', '%m/%d/%Y']
       )::DATE AS week_start,
       nullif(upper(site), '') AS warehouse,
       try_cast(regexp_extract(cost, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           AS raw_labor_cost,
       try_cast(regexp_extract(hours, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           AS raw_labor_hours,
       misshapen
           OR (week IS NOT NULL AND week_start IS NULL)
           OR (coalesce(cost, 'NaN') <> 'NaN' AND raw_labor_cost IS NULL)
           OR (coalesce(hours, 'NaN') <> 'NaN' AND raw_labor_hours IS NULL) AS is_bad
FROM trimmed

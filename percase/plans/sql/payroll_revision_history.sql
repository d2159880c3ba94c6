-- uses: payroll_entries
WITH marked AS (
    SELECT *,
           [raw_labor_cost, raw_labor_hours] IS DISTINCT FROM lag([raw_labor_cost, raw_labor_hours])
               OVER history AS opens,
           row_number() OVER history AS place,
           count(*) OVER (PARTITION BY week_start, warehouse) AS files
    FROM payroll_entries
    WINDOW history AS (PARTITION BY week_start, warehouse ORDER BY saved_at, file_id)
)
SELECT week_start, warehouse, row_number() OVER versions::INTEGER AS version_no,
       raw_labor_cost, raw_labor_hours, file_id,
       saved_at AS valid_from,
       lead(saved_at) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, files + 1) - place AS file_count
FROM marked
WHERE opens
WINDOW versions AS (PARTITION BY week_start, warehouse ORDER BY place)

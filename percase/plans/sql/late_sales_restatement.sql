-- uses: reported_lines
WITH ready AS (
    SELECT *, greatest(loaded_at::DATE + 1, week_start + 7) AS earliest FROM reported_lines
), runs AS (
    SELECT week_start, warehouse, earliest + ((10 - dayofweek(earliest)) % 7)::INTEGER AS run_date,
           count(*) AS added_lines, coalesce(sum(shipped_cases), 0) AS added_cases
    FROM ready
    GROUP BY ALL
)
SELECT week_start, warehouse, run_date, (row_number() OVER reruns - 1)::INTEGER AS revision_no,
       added_lines, added_cases, sum(added_cases) OVER reruns AS reported_cases
FROM runs
WINDOW reruns AS (PARTITION BY week_start, warehouse ORDER BY run_date)

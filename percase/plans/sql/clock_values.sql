-- The typed date, hours and pay of each record after a file's first, with the title above it.
-- uses: clock_records
WITH places AS (
    SELECT file_id,
           if(file_kind = 'timecard', [2, 3, 4], [
               list_position(cells, 'Date'),
               list_position(cells, 'Hours'),
               list_position(cells, 'Pay')
           ]) AS place
    FROM clock_records
    WHERE record_no = 1
), picked AS (
    SELECT *,
           trimmed[place[1]] AS day,
           if(file_kind = 'timecard', trimmed[3], replace(trimmed[place[2]], ',', '')) AS hours,
           replace(trimmed[place[3]], ',', '') AS pay,
           CASE WHEN cells[2] <> '' AND concat(cells[3], cells[4]) = '' THEN trimmed[2] END AS title
    FROM clock_records
    JOIN places USING (file_id)
    WHERE record_no > 1 AND list_count(place) = 3
)
SELECT file_id, file_kind, warehouse, record_no,
       last_value(title IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY record_no) AS job_title,
       try_strptime(
           regexp_extract(day, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})$'), ['%Y-%m-%d', '%m/%d/%Y']
       )::DATE AS work_date,
       try_cast(regexp_extract(hours, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           AS total_hours,
       try_cast(regexp_extract(pay, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           AS pay_amount
FROM picked

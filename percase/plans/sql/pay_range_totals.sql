-- uses: labor_entries_union
WITH entries AS (
    SELECT *, work_date BETWEEN DATE '2025-08-03' AND DATE '2025-08-09' AS in_range
    FROM labor_entries_union
    WHERE file_kind = 'daily_pay'
)
SELECT warehouse, count(*) FILTER (in_range) AS entry_count,
       coalesce(sum(total_hours) FILTER (in_range), 0) AS total_hours,
       coalesce(sum(pay_amount) FILTER (in_range), 0) AS total_pay
FROM entries
GROUP BY warehouse

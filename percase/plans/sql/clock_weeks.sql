-- The time clocks' entries summed per week and site.
-- uses: labor_entries_union
SELECT week_start, warehouse, count(DISTINCT file_id) AS file_count, count(*) AS entry_count,
       round(coalesce(sum(total_hours), 0), 2) AS total_hours,
       round(coalesce(sum(pay_amount), 0), 2) AS total_pay
FROM labor_entries_union
WHERE week_start IS NOT NULL AND warehouse IS NOT NULL
GROUP BY week_start, warehouse

-- uses: network_lines, labor_entries_union
WITH shipped AS (
    SELECT cal_date AS work_date, warehouse, coalesce(sum(shipped_cases), 0) AS cases
    FROM network_lines
    GROUP BY ALL
), worked AS (
    SELECT work_date, warehouse,
           round(coalesce(sum(total_hours), 0), 2) AS total_hours,
           round(coalesce(sum(pay_amount), 0), 2) AS total_pay
    FROM labor_entries_union
    WHERE work_date IS NOT NULL AND warehouse IS NOT NULL
    GROUP BY work_date, warehouse
)
SELECT *,
       cases / nullif(total_hours, 0) AS cases_per_hr,
       total_pay / nullif(cases, 0) AS pay_per_case
FROM shipped
FULL JOIN worked USING (work_date, warehouse)
